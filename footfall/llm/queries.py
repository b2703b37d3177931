"""Run the corpus operators on the tables in a data directory, returning hashes instead of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    jaccard_join,
    packing,
    pii,
    pii_spans,
    quality_rules,
    sharding,
    substring_dedup,
    warc_reader,
    warc_writer,
)
from footfall.llm.columns import null_as_empty, split_words
from footfall.sources.folders import scratch_path

SHARDS = 40

# Storage overhead per document: an ID and a length.
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``conversations`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards, balanced to within one row."""
    content = null_as_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and the amount of overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    with_metrics, metrics = quality_rules.TextMetrics.of("text").added_to(
        docs, *metric_names
    )
    reason = quality_rules.rejection_reason(docs, stored=metrics)
    is_short, is_repetitive = (
        quality_rules.RULES[name] for name in ("too_short", "repeated_phrases")
    )
    base_failed = is_short(metrics) | is_repetitive(metrics)
    return with_metrics.select(
        "doc_id",
        *metric_names,
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Returns each document's total and removed word counts and a hash of the remaining text.
    """
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the strict matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_spans = pii.detect_pii(docs, pii.default_detector(spark))
    strict_spans = F.filter("spans", lambda span: span["probability"].isNull())

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(formatted, ",")

    return with_spans.select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in pii_spans.STRICT_RULES
        ),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages with deduplicated payloads, then read the records back."""
    output_dir = scratch_path(spark, "packages")
    warc_writer.write_packages(read_table(spark, data_dir, "pages"), output_dir)
    return warc_reader.read_packages(spark, output_dir).select(
        warc_writer.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc_writer.parse_page_id("refers_to").alias("refers_to"),
        "problem",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at Jaccard >= 0.8."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` to a 2,048-token sequence, with a checksum of its token IDs."""
    chunks = packing.tokenize_and_chunk(docs)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence ID and offset, using 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))
