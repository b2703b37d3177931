"""Read ZIP-packaged web archives, such as WACZ files, without extracting them.

Reading has three steps, each returning a DataFrame that can be filtered before the next:

1. ``list_members`` parses the ZIP central directories.
2. ``read_index`` reads the CDXJ indexes and resolves each entry to a byte range in its package.
3. ``read_records`` fetches those ranges, coalescing adjacent reads.

Work is partitioned by byte range rather than by file, so a large package is read by many tasks and
fetching a few records takes only a few small reads. Indexes are split too: uncompressed indexes at
any offset, and gzipped indexes at the block boundaries listed in their ``.idx`` summary.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import zip_directory
from footfall.llm.columns import join_lookup
from footfall.llm.storage import list_files, open_file
from footfall.llm.warc_records import Record, block_offset, index_entry, payload_digest
from footfall.operators.skew import get_shuffle_partitions
from footfall.sources.folders import materialize

TEXT = pa.string()
NUMBER = pa.int64()
HEADERS = pa.map_(pa.string(), pa.string())
MEMBERS_SCHEMA = pa.schema(
    {"path": TEXT, "name": TEXT, "method": NUMBER, "start": NUMBER, "size": NUMBER}
)
SPLITS_SCHEMA = pa.schema([*MEMBERS_SCHEMA, ("first", NUMBER), ("end", NUMBER)])
ENTRIES_SCHEMA = pa.schema(
    {"path": TEXT, "url": TEXT, "filename": TEXT, "offset": NUMBER, "length": NUMBER}
)
RECORDS_SCHEMA = pa.schema(
    {
        "path": TEXT,
        "position": NUMBER,
        "url": TEXT,
        "record_type": TEXT,
        "record_id": TEXT,
    }
    | {
        "refers_to": TEXT,
        "headers": HEADERS,
        "http_headers": HEADERS,
        "payload": pa.binary(),
    }
    | {"payload_bytes": NUMBER, "payload_digest": TEXT, "problem": TEXT}
)

ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
SUMMARY_NAME_PATTERN = r"\.idx$"

# Approximate ratio of uncompressed to compressed size for a gzipped index.
COMPRESSION_RATIO = 8

# Records at most this many bytes apart are fetched in a single read.
MAX_READ_GAP_BYTES = 1 << 16


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(enumerate(rows), key=lambda pair: pair[0] // 10_000):
        yield pa.RecordBatch.from_pylist([row for _, row in indexed_rows], schema)


def _iter_members(packages: Iterable[dict]) -> Iterator[dict]:
    for package in packages:
        with open_file(package["path"]) as file:
            try:
                yield from (
                    package | member._asdict() for member in zip_directory.members(file)
                )
            except ValueError as error:
                raise ValueError(f"{package['path']}: {error}") from error


def list_members(packages: DataFrame) -> DataFrame:
    """Return the ``name``, ``method``, ``start`` and ``size`` of every ZIP member in each ``path``.

    Null paths are skipped and duplicate paths are read once. A file without a valid central
    directory fails the job, with its path in the error message.
    """
    paths = packages.select("path").dropna()
    distinct_paths = paths.repartition(
        get_shuffle_partitions(packages.sparkSession), "path"
    ).distinct()
    return distinct_paths.mapInArrow(
        lambda batches: _to_batches(_iter_members(_iter_rows(batches)), MEMBERS_SCHEMA),
        from_arrow_schema(MEMBERS_SCHEMA),
    )


def _decompress(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate streams or gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = None
    if decompressor:
        raise ValueError("the compressed data is cut off")


def _is_uncompressed(member: dict) -> bool:
    return member["method"] == zip_directory.STORED and not member["name"].endswith(
        ".gz"
    )


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the lines of a member that start within the split's ``[first, end)`` byte range."""
    first, end = split["first"], split["end"]
    if _is_uncompressed(split):
        # Start one byte early to detect whether the split begins on a line boundary.
        offset = max(first - 1, 0)
        stream = io.BufferedReader(
            file.get_stream(split["start"] + offset, split["size"] - offset), 1 << 20
        )
        offset += len(stream.readline()) if first else 0
        while offset < end and (line := stream.readline()):
            yield line
            offset += len(line)
        return
    stream = io.BufferedReader(
        file.get_stream(split["start"] + first, end - first), 1 << 20
    )
    chunks = iter(lambda: stream.read(1 << 16), b"")
    remainder = b""
    if split["method"] != zip_directory.STORED:
        chunks = _decompress(chunks, -zlib.MAX_WBITS)
    if split["name"].endswith(".gz"):
        chunks = _decompress(chunks, zlib.MAX_WBITS | 16)
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _compute_split_offsets(index: dict, split_bytes: int) -> list[int]:
    """Return split start offsets that cover the whole index, even if its summary is incomplete."""
    if _is_uncompressed(index):
        return list(range(0, index["size"], split_bytes))
    split_offsets, summary = [0], index["summary"]
    if summary and index["method"] == zip_directory.STORED:
        with open_file(index["path"]) as file:
            lines = _read_index_lines(
                file, summary | {"first": 0, "end": summary["size"]}
            )
            for offset in filter(None, map(block_offset, lines)):
                if (
                    split_offsets[-1] + split_bytes // COMPRESSION_RATIO
                    < offset
                    < index["size"]
                ):
                    split_offsets.append(offset)
    return split_offsets


def plan_index_splits(members: DataFrame, split_bytes: int) -> DataFrame:
    """Split indexes into ``[first, end)`` ranges of about ``split_bytes`` uncompressed bytes each.

    A compressed index without a summary is not splittable and produces a single split.
    """

    def generate_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            index | {"first": first, "end": end}
            for index in _iter_rows(batches)
            for first, end in pairwise(
                [*_compute_split_offsets(index, split_bytes), index["size"]]
            )
        )
        return _to_batches(splits, SPLITS_SCHEMA)

    def filter_by_suffix(suffix_pattern: str) -> DataFrame:
        matching = members.where(
            F.col("name").rlike(suffix_pattern) & (F.col("size") > 0)
        )
        return matching.withColumn("stem", F.regexp_replace("name", suffix_pattern, ""))

    summary = F.max(F.struct("start", "size", "name", "method")).alias("summary")
    summaries = (
        filter_by_suffix(SUMMARY_NAME_PATTERN).groupBy("path", "stem").agg(summary)
    )
    indexes = filter_by_suffix(INDEX_NAME_PATTERN).join(
        summaries, ["path", "stem"], "left"
    )
    return indexes.mapInArrow(generate_splits, from_arrow_schema(SPLITS_SCHEMA))


def _read_index_entries(splits: Iterable[dict]) -> Iterator[dict]:
    for split in splits:
        with open_file(split["path"]) as file:
            entries = filter(None, map(index_entry, _read_index_lines(file, split)))
            try:
                yield from (entry | {"path": split["path"]} for entry in entries)
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(
                    f"{split['path']}: {split['name']} is no CDXJ index"
                ) from error


def read_index(members: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Return each indexed record's package ``path``, ``url``, byte ``position`` and ``length``.

    The position is null if no stored member of the package contains the record's byte range. A
    package with archives but a missing or truncated index raises an error, since its records
    would otherwise be silently skipped.
    """
    members = materialize(members, "members")
    name = F.col("name")
    is_stored = F.col("method") == zip_directory.STORED
    archives, indexes = (
        members.where(name.rlike(pattern))
        for pattern in (ARCHIVE_NAME_PATTERN, INDEX_NAME_PATTERN)
    )
    if unindexed := archives.join(indexes, "path", "left_anti").first():
        raise ValueError(f"{unindexed.path} has no index")

    entries = (
        plan_index_splits(members, split_bytes)
        .repartition(
            get_shuffle_partitions(members.sparkSession), "path", "name", "first"
        )
        .mapInArrow(
            lambda batches: _to_batches(
                _read_index_entries(_iter_rows(batches)), ENTRIES_SCHEMA
            ),
            from_arrow_schema(ENTRIES_SCHEMA),
        )
    )
    # For duplicate member names, keep the last one, as ZIP extraction does.
    archive_ranges = (
        archives.where(is_stored)
        .groupBy("path", F.regexp_replace(name, "^archive/", "").alias("filename"))
        .agg(F.max("start").alias("start"), F.max_by("size", "start").alias("size"))
    )
    offset, length = F.col("offset"), F.col("length")
    in_bounds = (offset >= 0) & (length > 0) & (length <= F.col("size") - offset)
    return join_lookup(entries, archive_ranges, ["path", "filename"], "offset").select(
        "path",
        "url",
        F.when(in_bounds, F.col("start") + offset).alias("position"),
        "length",
    )


def _parse_record(data: bytes) -> dict:
    """Parse a record into column values. Revisits take payload size and digest from the headers."""
    try:
        record = Record.parse(data)
    except (ValueError, OSError, EOFError, zlib.error) as error:
        return {"problem": str(error)}
    headers = record.headers
    size = record.http_headers.get("content-length", "")
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    columns = vars(record) | {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
    }
    if columns["record_type"] == "revisit":
        size = int(size) if size.isdecimal() and len(size) < 19 else None
        return columns | {
            "payload": None,
            "payload_bytes": size,
            "payload_digest": declared_digest,
        }
    digest = payload_digest(record.payload)
    problem = (
        None
        if declared_digest in (None, digest)
        else "the payload does not match its digest"
    )
    payload_metadata = {"payload_bytes": len(record.payload), "payload_digest": digest}
    return columns | payload_metadata | {"problem": problem}


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group position-sorted entries that are close enough to fetch in a single range read."""
    read_group, end = [], 0
    for entry in entries:
        if read_group and entry["position"] > end + MAX_READ_GAP_BYTES:
            yield read_group
            read_group = []
        read_group.append(entry)
        end = max(end, entry["position"] + entry["length"])
    yield read_group


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, block), entries in groupby(
        _iter_rows(batches), lambda row: (row["path"], row["block"])
    ):
        if path is None or block is None:
            missing_records = (
                entry | {"problem": "no stored member holds the record"}
                for entry in entries
            )
            yield from _to_batches(missing_records, RECORDS_SCHEMA)
            continue
        records = []
        with open_file(path) as file:
            for read_group in _coalesce_reads(entries):
                start = read_group[0]["position"]
                ranges = [
                    (entry["position"] - start, entry["length"]) for entry in read_group
                ]
                data = file.read_at(max(map(sum, ranges)), start)
                for entry, (offset, length) in zip(read_group, ranges):
                    records.append(
                        entry | _parse_record(data[offset : offset + length])
                    )
        yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def read_records(entries: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Return one row per index entry, with the record's type, IDs, headers and ``payload``.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the payload, or taken
    from the headers for revisit records. Missing records, corrupt records and digest mismatches
    do not fail the job: they are reported in ``problem``, which is otherwise null.
    """
    ranges = entries.select("path", "url", "position", "length")
    block = F.when(F.col("length") > 0, F.floor(F.col("position") / block_bytes))
    # Entries are much smaller than their records, so their size must not set the partition count.
    return (
        ranges.withColumn("block", block)
        .repartition(get_shuffle_partitions(entries.sparkSession), "path", "block")
        .sortWithinPartitions("path", "block", "position")
        .mapInArrow(_fetch_records, from_arrow_schema(RECORDS_SCHEMA))
    )


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexed records from any ``.wacz`` and ``.zip`` files under ``folder``."""
    return read_records(
        read_index(list_members(list_files(spark, folder, "*.{wacz,zip}")))
    )
