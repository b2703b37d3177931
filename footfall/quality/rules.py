"""Data quality rules. Each rule counts its failing rows and passes when the count is zero.

Checks return ``test``, ``severity``, ``failing_rows`` and ``what_it_checks`` columns. Errors
affect downstream reports. Warnings should be reviewed but may reflect valid data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import parse_day
from footfall.functions.events import has_order_id, has_event_name
from footfall.functions.numbers import null_as_zero
from footfall.functions.rows import union_by_name, aggregate_to_rows
from footfall.operators.ranking import aggregate_over
from footfall.operators.star import RELATIONSHIPS, Model
from footfall.quality import keys

ERROR, WARNING = "error", "warning"

# Data is stale if its latest date is more than this many days old.
FRESHNESS_THRESHOLD_DAYS = 3

# Data-derived dimensions that reports can filter by; their keys are checked for uniqueness.
KEYED_DIMENSIONS = (
    "dim_device",
    "dim_geo",
    "dim_traffic_source",
    "dim_item",
    "dim_user",
)

# Items inherit their event's date, which is already checked on fact_events.
UNCHECKED_RELATIONSHIPS = {("fact_event_items", "dim_date")}


def _build_rule_result(
    test_name: str, severity: str, failing_rows: Column, description: str
) -> dict[str, object]:
    return {
        "test": test_name,
        "severity": severity,
        "failing_rows": null_as_zero(failing_rows.cast("long")),
        "what_it_checks": description,
    }


def check_completeness(model: Model, export_df: DataFrame, today: date) -> DataFrame:
    """Evaluate the six completeness and freshness rules from one small table of daily counts."""
    events_by_date = model["fact_events"].groupBy("date_key")
    shard_counts_df = export_df.groupBy("shard").agg(F.count("*").alias("exported"))
    daily_count_dfs = [
        events_by_date.agg(
            F.count("*").alias("stored"),
            F.count_if(F.col("event_id").isNull() | F.col("date_key").isNull()).alias(
                "unkeyed"
            ),
            F.count("session_id").alias("with_session"),
        ),
        shard_counts_df.select(parse_day("shard").alias("shard_day"), "exported"),
        model["fact_sessions"].agg(F.sum("event_count").alias("in_sessions")),
    ]
    min_date = F.min("date_key")
    max_date = F.max("date_key")
    in_range = F.col("shard_day").between(
        aggregate_over(min_date), aggregate_over(max_date)
    )
    counts_df = union_by_name(daily_count_dfs).withColumn(
        "exported", F.when(in_range, F.col("exported"))
    )

    def sum_or_zero(col_name: str) -> Column:
        return null_as_zero(F.sum(col_name))

    rules = [
        _build_rule_result(
            "fact_events_not_empty",
            ERROR,
            sum_or_zero("stored") == 0,
            "The event fact has rows.",
        ),
        _build_rule_result(
            "fact_events_matches_source_row_count",
            ERROR,
            F.abs(sum_or_zero("stored") - sum_or_zero("exported")),
            "The fact holds as many rows as the export's shards of the loaded range.",
        ),
        _build_rule_result(
            "event_id_and_date_key_not_null",
            ERROR,
            sum_or_zero("unkeyed"),
            "Each event can be identified and placed on a day.",
        ),
        _build_rule_result(
            "sessions_account_for_all_events",
            ERROR,
            F.abs(sum_or_zero("with_session") - sum_or_zero("in_sessions")),
            "The sessions' event counts add up to the events that have a session id.",
        ),
        _build_rule_result(
            "no_missing_days",
            WARNING,
            F.datediff(max_date, min_date) + 1 - F.count("date_key"),
            "Each day of the loaded range has events.",
        ),
        _build_rule_result(
            "data_is_fresh",
            WARNING,
            F.datediff(F.lit(today), max_date) > FRESHNESS_THRESHOLD_DAYS,
            f"The last loaded day is at most {FRESHNESS_THRESHOLD_DAYS} days old.",
        ),
    ]
    return aggregate_to_rows(counts_df, rules)


def check_unique(
    df: DataFrame, key: str, test_name: str, severity: str, description: str
) -> DataFrame:
    """Count the duplicated values of ``key``, treating null as a single value."""
    duplicate_count = F.count_if(F.col("count") > 1)
    return aggregate_to_rows(
        df.groupBy(key).count(),
        [_build_rule_result(test_name, severity, duplicate_count, description)],
    )


def check_relationships(model: Model) -> DataFrame:
    """Check dimension key uniqueness and fact-to-dimension referential integrity."""
    dimensions = [name for name in (*KEYED_DIMENSIONS, "dim_date") if name in model]
    relationships = [
        (fact, name)
        for name in dimensions
        for fact in RELATIONSHIPS[name].facts
        if fact in model and (fact, name) not in UNCHECKED_RELATIONSHIPS
    ]
    uniqueness_rules = [
        _build_rule_result(
            f"{name}_one_row_per_key",
            ERROR,
            keys.row_count(name) - keys.distinct_keys(name),
            f"No key of {name} is null or repeated; a repeat multiplies the rows joined to it.",
        )
        for name in dimensions
        if name in KEYED_DIMENSIONS
    ]
    orphan_rules = [
        _build_rule_result(
            f"orphans_{keys.FACT_LABELS[fact]}_to_{name}",
            ERROR,
            keys.orphans(fact, name),
            f"Each row of {fact} finds its row in {name}; the others drop out of filtered reports.",
        )
        for fact, name in relationships
    ]
    key_counts_df = keys.count_rows_by_key(
        model, dimensions, sorted({fact for fact, _ in relationships})
    )
    return aggregate_to_rows(key_counts_df, uniqueness_rules + orphan_rules)


def quality_report(model: Model, export_df: DataFrame, today: date) -> DataFrame:
    """Evaluate every rule that applies to the model's tables (24 for a complete model).

    Results are sorted by status (FAIL, WARN, PASS), then by test name.
    """
    events_df = model["fact_events"]
    result_dfs = [
        check_completeness(model, export_df, today),
        check_relationships(model),
        check_unique(
            events_df,
            "event_id",
            "event_id_unique",
            ERROR,
            "No two events share an id.",
        ),
        check_unique(
            events_df.where(has_event_name("purchase") & has_order_id()),
            "transaction_id",
            "duplicate_purchase_transaction_ids",
            WARNING,
            "No order is reported by several purchase events, which would overstate revenue.",
        ),
    ]
    passed = F.col("failing_rows") == 0
    status = (
        F.when(passed, "PASS")
        .when(F.col("severity") == ERROR, "FAIL")
        .otherwise("WARN")
    )
    report_df = union_by_name(result_dfs).select(
        "test", status.alias("status"), "failing_rows", "what_it_checks"
    )
    status_order = F.array_position(F.lit(["FAIL", "WARN", "PASS"]), F.col("status"))
    return report_df.orderBy(status_order, "test")
