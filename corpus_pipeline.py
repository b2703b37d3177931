"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. The cheap quality filter runs first, and deduplication and
decontamination run before redaction modifies the text.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--sequences] [--resume]
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, jaccard_join, packing, pii, quality_rules
from footfall.llm.queries import packing_plan, read_table
from footfall.session import get_spark_session
from footfall.sources import folders

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return quality_rules.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped.

    Null text stays null and gets a null ``n_chars``.
    """
    redacted = pii.redact(docs, pii.default_detector(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan the packing into 2,048-token sequences. Null or empty text yields only an EOS token."""
    return packing_plan(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like :func:`pack`, but return the packed sequences: token ids and chunk lengths."""
    return packing.sequences(packing.pack_chunks(packing.tokenize_and_chunk(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]

# Same as STAGES, but the last stage outputs training sequences instead of the packing plan.
SEQUENCE_STAGES = [*STAGES[:-1], ("sequences", pack_sequences)]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[Stage] = STAGES,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and return the final output (the packing plan by default).

    Each stage is checkpointed as Parquet under ``output_dir``, or a scratch directory if unset. It
    is written to a staging path and renamed to the stage name on completion. With ``resume``, the
    run continues after the last completed stage, assuming the input is unchanged. Without it,
    existing stage output raises ``FileExistsError``.

    Extra columns pass through the first four stages, and empty input produces empty output.
    """
    output_dir = output_dir or folders.scratch_path(spark, "stages")
    existing = folders.list_dir(spark, output_dir)
    num_completed = max(
        (i for i, (name, _) in enumerate(stages, 1) if name in existing), default=0
    )
    if not num_completed:
        docs = read_table(spark, sf_dir, "documents")
    elif resume:
        docs = spark.read.parquet(f"{output_dir}/{stages[num_completed - 1][0]}")
    else:
        raise FileExistsError(
            f"{output_dir} holds an earlier run; resume it or choose another folder"
        )

    for name, stage in stages[num_completed:]:
        staging_path = f"{output_dir}/draft-{name}-{uuid.uuid4().hex[:12]}"
        with folders.scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
        folders.move(spark, staging_path, f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--sequences", action="store_true", help="write token ids, not the plan"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are stored"
    )
    args = parser.parse_args()
    stages = SEQUENCE_STAGES if args.sequences else STAGES
    run(get_spark_session(), args.data, args.output, stages, args.resume)


if __name__ == "__main__":
    main()
