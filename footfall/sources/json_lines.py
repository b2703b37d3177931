"""Strict parsing of raw JSON event lines into the typed export, entirely within the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from footfall.sources.folders import materialize
from footfall.sources.schema import (
    DOUBLE,
    EVENT_SCHEMA,
    EXPORT_SCHEMA,
    EXPORT_LINE_SCHEMA,
    LONG,
    STRING,
    struct_fields,
    make_struct,
)
from footfall.sources.tables import StoredTable

INGESTED_EVENT_SCHEMA = make_struct(line_id=LONG, **struct_fields(EXPORT_SCHEMA))
REJECTED_LINE_SCHEMA = make_struct(**struct_fields(EXPORT_LINE_SCHEMA), status=STRING)

# Disable the non-standard JSON syntax that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Corrupt record column, which Spark populates when it cannot convert part of a line.
UNCONVERTED = "_footfall_unconverted"

# JSON types accepted for string and double fields, as named by ``schema_of_variant``.
# It reports very large integers as doubles, so those are matched by regex instead.
TYPE_CHECK_TEMPLATES = {
    STRING: "{kind} IN ('STRING', 'VOID') OR {value} RLIKE '^-?[0-9]+$'",
    DOUBLE: "{kind} LIKE 'DECIMAL%' OR {kind} IN ('VOID', 'BIGINT', 'DOUBLE')",
}


def _is_single_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one complete JSON object.

    The parser ignores anything after the first value. To detect trailing content, the payload is
    wrapped in an array, followed by a sentinel it cannot forge: its own digest. The payload is a
    single value only if that sentinel is parsed as the second element.
    """
    digest = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"digest":"'), digest, F.lit('"}]'))
    elements = F.from_json(
        wrapped, ArrayType(make_struct(digest=STRING)), STRICT_JSON_OPTIONS
    )
    return payload.rlike(r"^[ \t\r\n]*\{") & F.get(elements, 1)["digest"].eqNullSafe(
        digest
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace string and double types with variants to preserve the original JSON types."""
    if isinstance(data_type, StructType):
        return make_struct(
            **{field.name: _to_variant_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType() if data_type in TYPE_CHECK_TEMPLATES else data_type


def _type_mismatch_sql(raw_col: str, parsed_col: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true if any raw JSON value does not match its declared type."""
    if isinstance(data_type, StructType):
        field_checks = (
            _type_mismatch_sql(
                f"{raw_col}.{f.name}", f"{parsed_col}.{f.name}", f.dataType
            )
            for f in data_type
        )
        return " OR ".join(field_checks)
    if isinstance(data_type, ArrayType):
        element_check = _type_mismatch_sql("entry", "parsed", data_type.elementType)
        return f"array_contains(zip_with({raw_col}, {parsed_col}, (entry, parsed) -> {element_check}), TRUE)"
    if data_type in TYPE_CHECK_TEMPLATES:
        is_valid_sql = TYPE_CHECK_TEMPLATES[data_type].format(
            kind=f"schema_of_variant({raw_col})", value=parsed_col
        )
        return f"NOT ({is_valid_sql})"
    return "FALSE"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, and the parsed ``event`` struct if the status is ``ok``.

    The other statuses are ``blank``, ``malformed`` (not exactly one JSON object) and ``bad_type``.
    Spark would silently coerce an object to a string, or the string "NaN" to a double, so those
    fields are first parsed as variants and validated. Integers are accepted in string fields.
    """
    payload = F.col("payload")
    variant_schema = _to_variant_schema(EVENT_SCHEMA).add(UNCONVERTED, STRING)
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": UNCONVERTED}
    has_type_mismatch = F.expr(
        f"sent.{UNCONVERTED} IS NOT NULL OR {_type_mismatch_sql('sent', 'event', EVENT_SCHEMA)}"
    )
    status = (
        F.when(payload.isNull() | payload.rlike(r"^[ \t\r\n]*\z"), "blank")
        .when(~_is_single_json_object(payload), "malformed")
        .when(has_type_mismatch, "bad_type")
        .otherwise("ok")
    )
    # explode(array(...)) stops the optimizer from inlining the from_json calls into every check.
    return (
        lines_df.withColumn(
            "sent", F.explode(F.array(F.from_json(payload, variant_schema, options)))
        )
        .withColumn("event", F.explode(F.array(F.from_json(payload, EVENT_SCHEMA))))
        .select(*lines_df.columns, status.alias("status"), "event")
        .withColumn("event", F.when(F.col("status") == "ok", F.col("event")))
    )


@dataclass(frozen=True)
class IngestResult:
    """Output tables of an ingestion run. Every input line is written to one of the two."""

    events: StoredTable
    rejected: StoredTable


def ingest_lines(lines_df: DataFrame, target: str) -> IngestResult:
    """Write valid lines to ``target/events`` and all others to ``target/rejected``.

    Both are partitioned by shard, so ``events`` can be read as an export. Every shard present in
    ``lines_df`` is fully overwritten, which makes the job idempotent.
    """
    spark = lines_df.sparkSession
    events = StoredTable(spark, f"{target}/events", INGESTED_EVENT_SCHEMA, "shard")
    rejected = StoredTable(spark, f"{target}/rejected", REJECTED_LINE_SCHEMA, "shard")
    parallelism = spark.sparkContext.defaultParallelism
    if lines_df.rdd.getNumPartitions() < parallelism:
        # Text compresses so well that a single small file can take minutes to parse.
        lines_df = lines_df.repartition(parallelism, "line_id")
    is_valid = F.col("status") == "ok"
    parsed_df = parse_lines(lines_df).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    parsed_df = materialize(parsed_df, "parsed-lines")
    shards = [row.shard for row in parsed_df.select("shard").distinct().collect()]
    rejected.replace_partitions(parsed_df.where(~is_valid), shards)
    events.replace_partitions(
        parsed_df.where(is_valid).select("line_id", "shard", "event.*"), shards
    )
    return IngestResult(events, rejected)
