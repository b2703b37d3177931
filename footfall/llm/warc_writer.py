"""Write pages to ZIP-packaged web archives, deduplicating payloads.

Packages follow the WACZ layout: a WARC file under ``archive/``, its CDXJ index under ``indexes/``
and a manifest. Members are stored without ZIP compression to allow random access to records.
"""

from __future__ import annotations

import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import warc_records
from footfall.llm.columns import join_lookup, limit_arrow_batch_size, null_as_empty
from footfall.llm.storage import new_file
from footfall.sources import folders

ARCHIVE_FILENAME = "pages.warc.gz"
PAGE_URN_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a WARC record ID, or return null if it is not a page URN."""
    return F.regexp_extract(record_id, rf"^<{PAGE_URN_PREFIX}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _format_record_id(page_id: int | None) -> str:
    return f"<{PAGE_URN_PREFIX}{'unknown' if page_id is None else page_id}>"


def _serialize_pages(
    pages: Iterable[dict], date: str, index_lines: list[bytes]
) -> Iterator[bytes]:
    """Yield one WARC record per page and append its CDXJ line to ``index_lines``."""
    offset = 0
    for page in pages:
        payload = page["payload"]
        is_revisit = page["original"] not in (None, page["page_id"])
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        )
        digest = f"sha1:{warc_records.payload_digest(payload)}"
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _format_record_id(page["page_id"]),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                _format_record_id(page["original"]) if is_revisit else None
            ),
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = warc_records.format_headers("HTTP/1.1 200 OK", http_headers) + (
            b"" if is_revisit else payload
        )
        record = warc_records.serialize_record(headers, block)
        location = {
            "filename": ARCHIVE_FILENAME,
            "offset": offset,
            "length": len(record),
        }
        mime = "warc/revisit" if is_revisit else "text/html"
        index_lines.append(
            warc_records.format_index_line(
                url, date, mime=mime, digest=digest, **location
            )
        )
        offset += len(record)
        yield record


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into a package and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    entry = {"name": name.rpartition("/")[2], "path": name}
    return entry | {"hash": f"sha256:{digest.hexdigest()}", "bytes": size}


def _write_package(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06}.wacz"
    index_lines = []
    with new_file(folder, name) as file, zipfile.ZipFile(file, "w") as package:
        archive = _write_member(
            package,
            f"archive/{ARCHIVE_FILENAME}",
            _serialize_pages(chain([first_page], pages), date, index_lines),
        )
        resources = [
            archive,
            _write_member(package, "indexes/index.cdxj", sorted(index_lines)),
        ]
        manifest = {"profile": "data-package", "created": date, "resources": resources}
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    yield pa.record_batch({"records": [len(index_lines)]})


def write_packages(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the count.

    Among pages with identical payloads, the one with the highest ID becomes the ``response`` and
    the rest become ``revisit`` records that refer to it. Duplicates are found by grouping on
    digests only. Each task writes one package to ``folder``, which must be new or empty.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Null IDs sort lowest. Duplicate rows are written as
    identical records. Other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if folders.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folders.make_dirs(spark, folder)
    limit_arrow_batch_size(spark)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_as_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = (
        join_lookup(payloads, originals, ["digest"], "page_id")
        .drop("digest")
        .mapInArrow(partial(_write_package, folder, date), "records long")
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0
