"""Pre-load validation and profiling of the raw export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.dates import (
    DayRange,
    bounds,
    explode_days,
    local_day,
    parse_day,
)
from footfall.functions.events import arrival_time
from footfall.functions.numbers import to_money, money_sum, null_as_zero, ratio
from footfall.functions.params import (
    VALUE_FIELDS,
    STANDARD_PARAMS,
    has_mistyped_params,
    has_duplicate_params,
)
from footfall.functions.rows import union_by_name
from footfall.operators.event_ids import IDENTITY_COLUMNS
from footfall.operators.ranking import aggregate_over
from footfall.sources.export import get_shard_range
from footfall.sources.schema import (
    EVENT_SCHEMA,
    EXPORT_SCHEMA,
    STRING,
    struct_fields,
    make_struct,
)
from footfall.sources.tables import StoredTable

# Problems that fail a strict load. The others only result in a missing value.
BLOCKING_PROBLEMS = ("bad_date", "misfiled", "repeated_param")

INVALID_ROW_SCHEMA = make_struct(
    **struct_fields(EXPORT_SCHEMA), problems=ArrayType(STRING)
)


class BadExportError(ValueError):
    """Raised when the export contains rows that fail strict validation."""


def _problem_conditions() -> dict[str, Column]:
    bad_date = parse_day("event_date").isNull()
    return {
        "bad_date": bad_date,
        "misfiled": (F.col("event_date") != F.col("shard")) & ~bad_date,
        "no_timestamp": F.col("event_timestamp").isNull(),
        "repeated_param": has_duplicate_params(STANDARD_PARAMS.values()),
        "wrong_slot": has_mistyped_params(STANDARD_PARAMS.values()),
    }


def offending_rows(export: DataFrame) -> DataFrame:
    """Return the invalid rows, with a ``problems`` array listing the checks each one failed."""
    problem_labels = (
        F.when(condition, name) for name, condition in _problem_conditions().items()
    )
    problems_csv = F.concat_ws(",", *problem_labels)
    return export.where(problems_csv != "").withColumn(
        "problems", F.split(problems_csv, ",")
    )


def require_loadable(export: DataFrame) -> None:
    """Raise :class:`BadExportError` if any row has a blocking problem."""
    conditions = _problem_conditions()
    counts = export.agg(
        *(F.count_if(conditions[name]) for name in BLOCKING_PROBLEMS)
    ).first()
    failures = [
        f"{row_count} {name}"
        for name, row_count in zip(BLOCKING_PROBLEMS, counts)
        if row_count
    ]
    if failures:
        raise BadExportError(f"the export has blocking rows: {', '.join(failures)}")


def validate_export(
    export: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the invalid rows under ``output_dir``, and count them by shard and problem.

    With ``strict``, blocking problems raise :class:`BadExportError` after the rows are written.
    """
    table = StoredTable(
        export.sparkSession, f"{output_dir}/offending_rows", INVALID_ROW_SCHEMA
    )
    table.replace(offending_rows(export))
    if strict:
        require_loadable(table.read())
    shard_counts = export.groupBy("shard").agg(F.count("*").alias("shard_rows"))
    return (
        table.read()
        .select("shard", F.explode("problems").alias("problem"))
        .groupBy("shard", "problem")
        .agg(F.count("*").alias("bad_rows"))
        .join(shard_counts, "shard")
        .withColumn("blocking", F.col("problem").isin(*BLOCKING_PROBLEMS))
    )


def profile_parameters(export: DataFrame) -> DataFrame:
    """Profile the frequency and populated value fields of each parameter, per event name.

    Events are first grouped by shape: their parameter keys and which value fields are non-null.
    Tracking code produces few distinct shapes, so very few rows need to be exploded.
    """
    not_null_flags = ", ".join(
        f"entry.value.{field} IS NOT NULL AS {field}" for field in VALUE_FIELDS
    )
    shape = F.expr(
        f"sort_array(transform(event_params, entry -> struct(entry.key, {not_null_flags})))"
    )
    shape_counts = export.groupBy("event_name", shape.alias("shape")).count()

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_first_in_event = null_as_zero("pos") == 0
    is_first_for_key = is_first_in_event | ~F.get(
        "shape.key", F.col("pos") - 1
    ).eqNullSafe(F.col("col.key"))
    counts = (
        shape_counts.select("*", F.posexplode_outer("shape"))
        .groupBy(
            "event_name",
            F.col("col.key").alias("param_key"),
            F.col("pos").isNotNull().alias("is_entry"),
        )
        .agg(
            F.sum("count").alias("entries"),
            sum_counts_if(is_first_for_key).alias("events"),
            sum_counts_if(is_first_in_event).alias("events_opened"),
            *(
                sum_counts_if(F.col(f"col.{field}")).alias(f"{field}s")
                for field in VALUE_FIELDS
            ),
            sum_counts_if(
                ~F.greatest(*(f"col.{field}" for field in VALUE_FIELDS))
            ).alias("empty_values"),
        )
    )
    coverage = ratio("events", aggregate_over(F.sum("events_opened"), ["event_name"]))
    value_count_columns = [*(f"{field}s" for field in VALUE_FIELDS), "empty_values"]
    return (
        counts.withColumn("coverage", coverage)
        .where("is_entry")
        .select(
            "event_name",
            "param_key",
            "entries",
            "events",
            "coverage",
            *value_count_columns,
        )
    )


def diff_restated_shards(
    export: DataFrame, restated: DataFrame, days: DayRange
) -> DataFrame:
    """Count unchanged, changed, added and removed events per shard, with the revenue change.

    Counts are compared by identity and then by content hash, so duplicates need no pairing.
    """
    content_hash = F.md5(F.to_json(F.struct(*EVENT_SCHEMA.names))).alias("content")
    revenue = to_money("ecommerce.purchase_revenue_in_usd")
    tagged_dfs = (
        df.where(days.covers_shard()).select(
            "shard",
            *IDENTITY_COLUMNS,
            content_hash,
            F.lit(is_new).alias("is_new"),
            signed_revenue.alias("revenue"),
        )
        for df, is_new, signed_revenue in (
            (export, False, -revenue),
            (restated, True, revenue),
        )
    )
    changed_count = F.least("gone", "come")
    return (
        union_by_name(tagged_dfs)
        .groupBy("shard", *IDENTITY_COLUMNS, "content")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"),
            F.count_if("is_new").alias("new"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("same", F.least("old", "new"))
        .groupBy("shard", *IDENTITY_COLUMNS)
        .agg(
            F.sum("same").alias("same"),
            F.sum(F.col("old") - F.col("same")).alias("gone"),
            F.sum(F.col("new") - F.col("same")).alias("come"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("shard")
        .agg(
            F.sum("same").alias("unchanged_events"),
            F.sum(changed_count).alias("changed_events"),
            F.sum(F.col("come") - changed_count).alias("added_events"),
            F.sum(F.col("gone") - changed_count).alias("removed_events"),
            null_as_zero(money_sum("revenue")).alias("revenue_change_usd"),
        )
    )


def lookback_coverage(export: DataFrame, runs: DataFrame, time_zone: str) -> DataFrame:
    """Return the refresh count, missed event count and required lookback for each shard.

    ``runs`` is the scheduler's log. An event counts as missed if it arrived after the last
    successful run that reloaded its day.
    """
    first_day, last_day = bounds(get_shard_range(export))
    run_day = local_day(F.unix_micros("started_at"), time_zone)
    capped_lookback = F.least("lookback_days", F.datediff(run_day, first_day)).cast(
        "int"
    )
    covered_day = explode_days(
        F.date_sub(run_day, capped_lookback), F.least(F.date_sub(run_day, 1), last_day)
    )
    # Safe to broadcast: at most one row per export day, regardless of event or run volume.
    runs_by_shard = (
        runs.where(
            F.col("succeeded") & (F.col("lookback_days") >= 1) & first_day.isNotNull()
        )
        .select(covered_day.alias("shard_date"), "started_at")
        .groupBy(F.date_format("shard_date", "yyyyMMdd").alias("shard"))
        .agg(F.count("*").alias("runs"), F.max("started_at").alias("last_run_at"))
    )
    is_missed = F.col("last_run_at").isNull() | (
        arrival_time() > F.unix_micros("last_run_at")
    )
    delay_days = F.datediff(
        local_day(F.col("last_arrival"), time_zone), parse_day("shard")
    )
    return (
        export.where(F.col("event_timestamp").isNotNull())
        .join(F.broadcast(runs_by_shard), "shard", "left")
        .groupBy("shard", "runs", "last_run_at")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_missed).alias("missed_events"),
            F.max(arrival_time()).alias("last_arrival"),
        )
        .select(
            parse_day("shard").alias("shard_date"),
            "events",
            null_as_zero("runs").alias("runs"),
            "last_run_at",
            "missed_events",
            F.greatest(delay_days + 1, F.lit(1)).cast("long").alias("lookback_needed"),
        )
    )
