"""Quality checks and audits for a data directory. Audits run against the legacy loader's model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange
from footfall.functions.rows import union_by_name
from footfall.operators.dimensions import dim_date
from footfall.operators.flatten import read_events
from footfall.operators.star import Model
from footfall.plans.rehearsal import build_model_from_export
from footfall.quality import audits, export_checks, keys, rules, verification
from footfall.sources import inputs
from footfall.sources.folders import scratch_path

# Maps model table names to the legacy loader's tables.
LEGACY_TABLES = {
    "fact_events": "legacy_events",
    "fact_sessions": "legacy_sessions",
    "dim_device": "legacy_devices",
    "dim_geo": "legacy_geos",
}
LEGACY_DIMENSIONS = ("dim_device", "dim_geo")


def _read_legacy_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return inputs.read_raw_table(spark, data_dir, LEGACY_TABLES[table_name])


def _read_legacy_model(spark: SparkSession, data_dir: str) -> Model:
    return {name: _read_legacy_table(spark, data_dir, name) for name in LEGACY_TABLES}


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per shard, the rows that would fail a strict load or silently lose a value."""
    scratch_dir = scratch_path(spark, "validation")
    return export_checks.validate_export(inputs.export(spark, data_dir), scratch_dir)


def parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event name's parameters by frequency and populated value field."""
    return export_checks.profile_parameters(inputs.export(spark, data_dir))


def restatement_changes(
    spark: SparkSession, data_dir: str, days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Diff each restated shard against the original export."""
    export_df = inputs.export(spark, data_dir)
    restated_df = inputs.read_restated(spark, data_dir)
    return export_checks.diff_restated_shards(export_df, restated_df, days)


def consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue excluded from user and session metrics by missing consent."""
    return audits.compute_consent_coverage(read_events(spark, data_dir))


def lookback_coverage(
    spark: SparkSession, data_dir: str, time_zone: str = inputs.TIME_ZONE
) -> DataFrame:
    """Report each day's coverage by scheduled refreshes and the lookback window it required."""
    runs_df = inputs.table(spark, data_dir, "refresh_runs")
    return export_checks.lookback_coverage(
        inputs.export(spark, data_dir), runs_df, time_zone
    )


def verify_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model and run the five post-backfill checks."""
    return verification.verify_model(build_model_from_export(spark, data_dir))


def quality_report(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Build the model and validate it against all 24 rules."""
    model = build_model_from_export(spark, data_dir, today)
    return rules.quality_report(model, inputs.export(spark, data_dir), today)


def audit_stored_model(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Validate the legacy model against the rules that apply to its four tables."""
    model = _read_legacy_model(spark, data_dir)
    export_df = inputs.export(spark, data_dir)
    return rules.quality_report(model, export_df, today).drop("what_it_checks")


def source_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily legacy event counts against the export."""
    events_df = _read_legacy_table(spark, data_dir, "fact_events")
    return audits.reconcile_daily_counts(events_df, inputs.export(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated event IDs in the legacy model."""
    return audits.find_duplicate_event_ids(
        _read_legacy_table(spark, data_dir, "fact_events")
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the legacy dimensions and the event rows added by join fan-out."""
    return keys.find_key_conflicts(
        _read_legacy_model(spark, data_dir), LEGACY_DIMENSIONS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the legacy fact tables that have no matching dimension row."""
    facts = ("fact_events", "fact_sessions")
    return keys.find_orphan_keys(
        _read_legacy_model(spark, data_dir), facts, LEGACY_DIMENSIONS
    )


def orphan_rows(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Return legacy fact rows with no match in the device, geo or date dimension."""
    model = {**_read_legacy_model(spark, data_dir), "dim_date": dim_date(spark, today)}
    dimensions = (*LEGACY_DIMENSIONS, "dim_date")
    orphans_df = union_by_name(
        keys.orphan_rows(model, fact, *dimensions).withColumn(
            "fact", F.lit(keys.FACT_LABELS[fact])
        )
        for fact in ("fact_events", "fact_sessions")
    )
    key_cols = (
        "event_id",
        "user_key",
        "session_id",
        "date_key",
        "device_key",
        "geo_key",
    )
    return orphans_df.select("fact", *key_cols, "no_device", "no_geo", "no_date")


def session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy sessions that are missing, stale, split or miscounted."""
    events_df = _read_legacy_table(spark, data_dir, "fact_events")
    return audits.session_reconciliation(
        events_df, _read_legacy_table(spark, data_dir, "fact_sessions")
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders reported by multiple purchase events and the resulting overstated revenue."""
    return audits.find_duplicate_transactions(read_events(spark, data_dir))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose total does not match the sum of their line items."""
    return audits.order_item_reconciliation(read_events(spark, data_dir))
