"""Byte-range reads and direct file writes from tasks, on any filesystem that Arrow supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files without reading them."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(path, format="binaryFile").select("path", "length")


def explode_block_starts(length: Column, block_size: Column | int) -> Column:
    """Generate one row per block start offset within ``length``, which must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), length - 1, F.lit(block_size)))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to an Arrow filesystem and path."""
    if re.match(r"(?!file:)[\w+.-]+://", path):
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
        )
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``, which fetches only the requested bytes."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    Spark readers ignore the temporary file, so a failed task exposes no partial output. A retried
    task overwrites the output of its previous attempt.
    """
    filesystem, fs_path = _resolve_path(folder)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, f"{fs_path}/{name}")
