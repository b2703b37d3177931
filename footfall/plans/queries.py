"""End-to-end runs of each job that read a data folder, write to scratch space and return results.

Use these to dry-run a job on a property's data before pointing it at the production warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DayRange, explode_days
from footfall.functions.numbers import to_money, money_sum, null_as_zero
from footfall.functions.rows import union_by_name
from footfall.functions.selection import Selection
from footfall.operators.flatten import read_events
from footfall.operators.measures import Facts, compute_measures
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.skew import null_safe_join
from footfall.operators.star import RELATIONSHIPS, filter_model
from footfall.plans import build, incremental, load, publish, refresh, release, repair
from footfall.plans.rehearsal import (
    build_model_from_export,
    get_export_range,
    create_loaded_warehouse,
    create_scratch_warehouse,
)
from footfall.plans.sql_functions import register_table_functions
from footfall.quality.verification import profile_tables
from footfall.sources import inputs
from footfall.sources.export import with_restated
from footfall.sources.folders import materialize, scratch_path
from footfall.sources.model_schema import CHANNEL_COLUMN
from footfall.sources.schema import PRODUCT_ATTRIBUTES
from footfall.sources.warehouse import Warehouse

# The column to count distinct values of in each history view.
VIEW_MEMBERS = {
    "fact_event_items": "item_id",
    "bridge_event_params": "param_key",
    "bridge_user_properties": "property_key",
}

# An attribute of each dimension to slice by, and the revenue column of each fact table.
SLICE_ATTRIBUTES = {
    "dim_date": "day_name",
    "dim_device": "browser_version",
    "dim_geo": "country",
    "dim_traffic_source": CHANNEL_COLUMN,
    "dim_user": "first_seen_date",
    "dim_app_info": "app_version",
    "dim_item": "item_category",
}
REVENUE_COLUMNS = {
    "fact_events": "purchase_revenue_in_usd",
    "fact_sessions": "session_revenue_usd",
    "fact_event_items": "item_revenue_in_usd",
}

# Tests that always fail if the export has events in the wrong shard or without a timestamp.
SOURCE_QUALITY_TESTS = (
    "fact_events_matches_source_row_count",
    "event_id_unique",
    "event_id_and_date_key_not_null",
)


def _with_counts(totals: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add a row count per key for each of ``tables``, which must contain only the key column."""
    tagged = union_by_name(
        df.toDF(key).withColumn(name, F.lit(1)) for name, df in tables.items()
    )
    counts = tagged.groupBy(key).agg(*(F.count(name).alias(name) for name in tables))
    return totals.join(counts, key, "left").withColumns(
        {name: null_as_zero(name) for name in tables}
    )


def load_event_window(
    spark: SparkSession, data_dir: str, days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Load the export, overwrite a window with restated data twice, and return daily totals."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    for _ in range(2):
        load.load_days(inputs.read_restated(spark, data_dir), warehouse, days)
    return load.compute_daily_totals(warehouse["fact_events"].read())


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restated data, overwrite it with the full export, and return daily totals."""
    warehouse = create_scratch_warehouse(spark)
    load.full_reload(inputs.read_restated(spark, data_dir), warehouse)
    load.full_reload(inputs.export(spark, data_dir), warehouse)
    metrics = ("events", "distinct_ids", "max_event_id", "users", "revenue_usd")
    return load.compute_daily_totals(warehouse["fact_events"].read(), metrics)


def build_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model, and count the rows and distinct keys of its twelve tables."""
    return profile_tables(build_model_from_export(spark, data_dir, prepare_ids=True))


def backfill_history(
    spark: SparkSession, data_dir: str, today: date = inputs.TODAY
) -> DataFrame:
    """Load the export month by month, build the model, and return monthly counts and revenue."""
    export = inputs.export(spark, data_dir)
    sites = inputs.sites(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    model = refresh.backfill(
        export, warehouse, get_export_range(export), sites=sites, today=today
    )

    def select_month(table: str, date_column: str = "date_key") -> DataFrame:
        return model[table].select(F.trunc(date_column, "month"))

    month_keys = {
        "item_rows": select_month("fact_event_items"),
        "param_rows": select_month("bridge_event_params"),
        "property_rows": select_month("bridge_user_properties"),
        "sessions": select_month("fact_sessions"),
        "first_seen_users": select_month("dim_user", "first_seen_date"),
    }
    by_month = model["fact_events"].groupBy(
        F.trunc("date_key", "month").alias("month_start")
    )
    totals = by_month.agg(
        F.count("*").alias("events"),
        money_sum("purchase_revenue_in_usd").alias("revenue_usd"),
    )
    return _with_counts(totals, "month_start", **month_keys).select(
        "month_start", "events", *month_keys, "revenue_usd"
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, chunk_days: int = 14, stop_after: int = 2
) -> DataFrame:
    """Stop a chunked backfill early, resume it, and show which run loaded each day."""
    export = inputs.export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    days = get_export_range(export)
    refresh.load_in_chunks(export, warehouse, days, chunk_days, max_chunks=stop_after)
    refresh.load_in_chunks(export, warehouse, days, chunk_days, resume=True)
    date_key = explode_days(F.col("chunk_start"), F.col("chunk_end")).alias("date_key")
    runs = (
        warehouse["loaded_chunks"].read().select(date_key, "chunk_start", "run_number")
    )
    totals = load.compute_daily_totals(
        warehouse["fact_events"].read(), ["events", "distinct_ids"]
    )
    return runs.join(totals, "date_key")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    time_zone: str = inputs.TIME_ZONE,
    lookback_days: int = refresh.DEFAULT_LOOKBACK_DAYS,
    now: datetime = inputs.NOW,
) -> DataFrame:
    """Run the scheduled refresh against the restated data, and summarize each stored day."""
    window = refresh.get_lookback_window(time_zone, lookback_days, now)
    export = with_restated(
        inputs.export(spark, data_dir), inputs.read_restated(spark, data_dir), window
    )
    warehouse = create_loaded_warehouse(spark, data_dir)
    sites = inputs.sites(spark, data_dir)
    model = refresh.daily_refresh(
        export, warehouse, time_zone, lookback_days, now, sites
    )
    totals = load.compute_daily_totals(model["fact_events"], ["events", "revenue_usd"])
    return _with_counts(
        totals.select(
            "date_key", window.covers().alias("reloaded"), "events", "revenue_usd"
        ),
        "date_key",
        sessions=model["fact_sessions"].select("date_key"),
        last_seen_users=model["dim_user"].select("last_seen_date"),
    )


def repair_stale_days(
    spark: SparkSession, data_dir: str, restated_days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Find and reload the days changed by the restated data, and return their updated totals."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    restated = inputs.read_restated(spark, data_dir)
    export = with_restated(inputs.export(spark, data_dir), restated, restated_days)
    repaired = repair.repair_days(export, warehouse, get_export_range(export))
    totals = load.compute_daily_totals(
        warehouse["fact_events"].read(), ["events", "revenue_usd"]
    )
    counts_before = repaired.select(
        "date_key", F.col("stored_events").alias("events_before")
    )
    return counts_before.join(totals, "date_key", "left").fillna({"events": 0})


def _create_warehouse_with_table(
    spark: SparkSession, data_dir: str, table: str
) -> Warehouse:
    warehouse = create_loaded_warehouse(spark, data_dir)
    warehouse[table].replace(
        incremental.DERIVED_TABLE_SPECS[table].build(warehouse["fact_events"].read())
    )
    return warehouse


def refresh_sessions(
    spark: SparkSession, data_dir: str, days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Merge a reloaded window into the sessions table, and return it with rebuilt rows flagged."""
    table = "fact_sessions"
    warehouse = _create_warehouse_with_table(spark, data_dir, table)
    restated = inputs.read_restated(spark, data_dir)
    affected_keys = incremental.reload_and_merge(restated, warehouse, days, [table])[
        table
    ]
    rebuilt = affected_keys.withColumn("rebuilt", F.lit(True))
    return null_safe_join(warehouse[table].read(), rebuilt, SESSION_KEY, "left").fillna(
        {"rebuilt": False}
    )


def upsert_dim_user(
    spark: SparkSession, data_dir: str, days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Upsert users from a reloaded window, and return every stored user with its change type."""
    warehouse = _create_warehouse_with_table(spark, data_dir, "dim_user")
    users = warehouse["dim_user"]
    row_struct = F.struct(*users.schema.names)
    snapshot = materialize(
        users.read().select("user_key", row_struct.alias("before")), "users-before"
    )
    incremental.reload_and_merge(
        inputs.read_restated(spark, data_dir), warehouse, days, ["dim_user"]
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(row_struct.eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    joined = users.read().join(snapshot, "user_key", "left")
    return joined.select(*users.schema.names, change_type.alias("change_type"))


def _count_view_rows(
    spark: SparkSession, stage: str, loaded_range: DayRange
) -> DataFrame:
    """Count the rows and distinct members of each history view, querying it by name in SQL."""
    statement = " UNION ALL ".join(f"""
        SELECT :stage AS stage, '{view}' AS view_name, :first AS range_start, :last AS range_end,
            count(*) AS row_count, count(DISTINCT {member}) AS distinct_members
        FROM {view}
        """ for view, member in VIEW_MEMBERS.items())
    return spark.sql(
        statement,
        args={"stage": stage, "first": loaded_range.start, "last": loaded_range.end},
    )


def history_views(
    spark: SparkSession, data_dir: str, first_stage_end: date = date(2024, 12, 15)
) -> DataFrame:
    """Load the export in two stages, and query the history views' row counts after each."""
    export = inputs.export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    register_table_functions(export)
    days = get_export_range(export)
    stages = {
        "first": [day for day in days if day <= first_stage_end],
        "second": [day for day in days if day > first_stage_end],
    }
    counts = []
    for stage, stage_days in stages.items():
        load.load_days(export, warehouse, stage_days)
        try:
            loaded_range = build.get_loaded_range(warehouse)
        except build.EmptyFactError:
            continue
        build.bind_history_views(export, warehouse, loaded_range)
        counts.append(_count_view_rows(spark, stage, loaded_range))
    if counts:
        return union_by_name(counts)
    return spark.createDataFrame(
        [],
        "stage string, view_name string, range_start date, range_end date, "
        "row_count long, distinct_members long",
    )


def publish_reporting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, read it back, and return its column-pruned event fact table."""
    output_dir = scratch_path(spark, "published")
    publish.publish_model(build_model_from_export(spark, data_dir), output_dir)
    return publish.open_published(spark, output_dir)["fact_events"]


def _summarize_page(page: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Union the data of a page's visuals into one DataFrame with a common schema."""
    exprs_by_visual = {
        "cards": ("kpi", "current_value", "change_pct", "direction"),
        "trend": ("string(date_key)", "value"),
        "variance": ("source", "current_value", "variance", "direction"),
        "quality": ("source", "session_share", "ecvr", "verdict"),
        "quadrant": ("source", "x", "y"),
    }
    aliases = ("label", "value", "second_value", "status")
    return union_by_name(
        page[visual].selectExpr(
            *keys,
            f"'{visual}' AS visual",
            *(f"{expr} AS {alias}" for expr, alias in zip(exprs, aliases)),
        )
        for visual, exprs in exprs_by_visual.items()
    )


def acquisition_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    kpi: str = "Total users",
) -> DataFrame:
    """Write the tables for the user-acquisition page, and return the data of each visual."""
    facts = Facts.from_events(
        read_events(spark, data_dir), publish.get_page_attributes(selection)
    )
    output_dir = scratch_path(spark, "page")
    return _summarize_page(
        publish.write_acquisition_page(facts, output_dir, selection, kpi)
    )


def saved_reports_from_model(
    spark: SparkSession, data_dir: str, kpi: str = "Total users"
) -> DataFrame:
    """Compute the user-acquisition page for every saved selection from the stored model."""
    model = build_model_from_export(spark, data_dir)
    selections = inputs.table(spark, data_dir, "report_selections")
    pages = publish.write_saved_pages(
        model, selections, scratch_path(spark, "pages"), kpi
    )
    return _summarize_page(pages, "selection_id")


def gated_publication(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = inputs.RESTATED_DAYS,
    today: date = inputs.TODAY,
) -> DataFrame:
    """Release the export with test waivers, then its restated days without and with waivers."""
    export = inputs.export(spark, data_dir)
    sites = inputs.sites(spark, data_dir)
    restated = with_restated(export, inputs.read_restated(spark, data_dir), days)
    warehouse = create_scratch_warehouse(spark)
    output_dir = scratch_path(spark, "published")
    runs = [
        (export, get_export_range(export), SOURCE_QUALITY_TESTS),
        (restated, days, ()),
        (restated, None, SOURCE_QUALITY_TESTS),
    ]
    results = []
    for run_number, (source_df, window, waived_tests) in enumerate(runs, start=1):
        blocking_tests = release.release(
            source_df, warehouse, output_dir, window, today, waived_tests, sites
        )
        result = publish.count_published_rows(spark, output_dir).select(
            F.lit(run_number).cast("long").alias("run_number"),
            "table_name",
            F.lit(len(blocking_tests)).cast("long").alias("blocking_tests"),
            F.lit(not blocking_tests).alias("published"),
            "row_count",
        )
        results.append(materialize(result, "release"))
    return union_by_name(results)


def refresh_item_fact(
    spark: SparkSession, data_dir: str, days: DayRange = inputs.RESTATED_DAYS
) -> DataFrame:
    """Refresh from a source with only the restated days, and total the item lines per product."""
    export = inputs.export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    build.store_item_fact(export, warehouse)
    load.load_days(export, warehouse, get_export_range(export))
    restated = inputs.read_restated(spark, data_dir)
    sites = inputs.sites(spark, data_dir)
    model = refresh.refresh_window(restated, warehouse, days, sites, inputs.TODAY)

    stored_ids = (
        model["fact_events"]
        .select("event_id", F.lit(True).alias("is_linked"))
        .distinct()
    )
    totals = (
        model["fact_event_items"]
        .groupBy("event_id", "item_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(to_money("item_revenue_in_usd")).alias("revenue"),
        )
        .join(stored_ids, "event_id", "left")
        .groupBy("item_id")
        .agg(
            F.sum("lines").alias("item_lines"),
            F.sum(F.when(F.col("is_linked"), F.col("lines")).otherwise(0)).alias(
                "linked_lines"
            ),
            money_sum("revenue").alias("revenue_usd"),
        )
    )
    products = totals.join(
        model["dim_item"], F.col("item_id") == F.col("item_key"), "left"
    )
    return products.select("item_id", *PRODUCT_ATTRIBUTES, *totals.columns[1:])


def query_model_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice every fact table by each related dimension, querying by name in a new Spark session."""
    warehouse = create_scratch_warehouse(spark)
    new_session = spark.newSession()
    build_model_from_export(spark, data_dir, warehouse=warehouse)
    slice_queries = [
        f"""
        SELECT '{fact}' AS fact, '{dimension}' AS dimension, string({SLICE_ATTRIBUTES[dimension]}) AS member,
            sum(row_count) AS row_count, double(sum(revenue)) AS revenue_usd
        FROM (
            SELECT {relationship.fact_key} AS used_key, count(*) AS row_count,
                sum(CAST({REVENUE_COLUMNS[fact]} AS DECIMAL(38, 6))) AS revenue
            FROM {fact} GROUP BY used_key
        )
        LEFT JOIN {dimension} ON used_key = {relationship.key}
        GROUP BY member
        """
        for dimension, relationship in RELATIONSHIPS.items()
        for fact in relationship.facts
    ]
    bridge_queries = [
        f"SELECT '{view}', NULL, {member}, count(*), NULL FROM {view} GROUP BY {member}"
        for view, member in VIEW_MEMBERS.items()
        if view not in REVENUE_COLUMNS
    ]
    reopened_warehouse = Warehouse(new_session, warehouse.root)
    path = scratch_path(spark, "slices")
    statement = " UNION ALL ".join(slice_queries + bridge_queries)
    build.query_model(
        inputs.export(new_session, data_dir), reopened_warehouse, statement
    ).write.parquet(path)
    return spark.read.parquet(path)


def model_kpis_by_channel(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(device_categories=("mobile", "tablet")),
) -> DataFrame:
    """Compute the model's measures by channel and weekend flag, for mobile and tablet by default."""
    attributes = ["channel", "is_weekend"]
    model = filter_model(build_model_from_export(spark, data_dir), selection)
    return compute_measures(Facts.from_model(model, attributes), attributes)


def sql_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query units sold per platform and brand using the SQL table functions."""
    export = inputs.export(spark, data_dir)
    register_table_functions(export)
    days = get_export_range(export)
    return spark.sql(
        """
        SELECT platform, line.item_brand, count(*) AS item_lines, sum(line.quantity) AS units
        FROM events_with_id(:first, :last) LATERAL VIEW explode(items) AS line
        WHERE event_name = 'purchase'
        GROUP BY platform, line.item_brand
        """,
        args={"first": days.start, "last": days.end},
    )
