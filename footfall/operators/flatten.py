"""Flatten the nested export into one table per grain: events, items, parameters, properties.

Items and parameters have separate tables because joining them to the events would fan out rows
and inflate every event-level measure. No deduplication, trimming or case normalization is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import parse_day_sql
from footfall.functions.keys import KEY_ATTRIBUTES, hash_key_sql
from footfall.functions.params import STANDARD_PARAMS, Param, has_duplicate_params
from footfall.operators.event_ids import (
    FACT_SORT_KEYS,
    IDENTITY_COLUMNS,
    LIST_SORT_KEYS,
    DuplicateIdentities,
    build_event_id_sql,
    with_event_ids,
)
from footfall.sources import inputs
from footfall.sources.model_schema import (
    APP_ATTRIBUTES,
    DEVICE_ATTRIBUTES,
    FACT_EVENTS_SCHEMA,
    GEO_ATTRIBUTES,
    TRAFFIC_ATTRIBUTES,
)
from footfall.sources.schema import (
    ECOMMERCE_SCHEMA,
    EVENT_SCHEMA,
    ITEM_SCHEMA,
    PARAM_VALUE_SCHEMA,
    PROPERTY_VALUE_SCHEMA,
)


def _fields(parent: str, names: Sequence[str]) -> dict[str, str]:
    return {name: f"{parent}.{name}" for name in names}


def _build_event_expressions() -> dict[str, str]:
    """Map each event fact column to a SQL expression over export rows with event ids."""
    paths = DEVICE_ATTRIBUTES | GEO_ATTRIBUTES | APP_ATTRIBUTES | TRAFFIC_ATTRIBUTES
    required_paths = {"app_info_key": paths["app_id"]}
    derived = {
        # Whole-stage code generation would put all 66 columns into one method, too long for the
        # JVM to compile. A lambda disables it for this projection, which halves the runtime.
        "event_id": "transform(array(event_id), id -> id)[0]",
        "date_key": parse_day_sql("event_date"),
        "user_key": "user_pseudo_id",
        "user_ltv_revenue": "user_ltv.revenue",
        "user_ltv_currency": "user_ltv.currency",
        "hostname": "event_dimensions.hostname",
        **paths,
        **_fields("privacy_info", EVENT_SCHEMA["privacy_info"].dataType.names),
        **_fields("ecommerce", ECOMMERCE_SCHEMA.names),
        **{name: param.sql() for name, param in STANDARD_PARAMS.items()},
        **{
            key: hash_key_sql(
                (paths[name] for name in attributes), required_paths.get(key)
            )
            for key, attributes in KEY_ATTRIBUTES.items()
        },
    }
    return {name: derived.get(name, name) for name in FACT_EVENTS_SCHEMA.names}


EVENT_EXPRESSIONS = _build_event_expressions()


def _get_event_expressions(*names: str) -> dict[str, str]:
    return {name: EVENT_EXPRESSIONS[name] for name in names}


def _build_select_list(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


@dataclass(frozen=True)
class FlattenSpec:
    """Definition of a flattened export table, shared by the DataFrame and SQL APIs.

    ``columns`` are SQL expressions, in which ``entry`` is one element of the ``unnest`` array.
    ``id_order`` holds the sort keys used to assign event ids, if the table includes them.
    """

    columns: Mapping[str, str]
    unnest: str | None = None
    id_order: Sequence[str] | None = None

    def select(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Build the table from export rows, which must already have event ids if it needs them."""
        if self.unnest:
            df = df.withColumn("entry", F.explode(self.unnest))
        return df.selectExpr(*_build_select_list(self.columns), *extra_columns)

    def sql(self, sliced: str) -> str:
        """Build the table's SQL query over a relation prepared by ``slice_skewed_identities``."""
        relation = (
            sliced
            if self.id_order is None
            else f"({build_event_id_sql(sliced, self.id_order)})"
        )
        lateral_view = (
            f"LATERAL VIEW explode({self.unnest}) entries AS entry"
            if self.unnest
            else ""
        )
        return f"SELECT {', '.join(_build_select_list(self.columns))} FROM {relation} {lateral_view}"


EVENTS_SPEC = FlattenSpec(EVENT_EXPRESSIONS, id_order=FACT_SORT_KEYS)
ITEMS_SPEC = FlattenSpec(
    _get_event_expressions("event_id", "date_key", "event_timestamp")
    | _fields("entry", ITEM_SCHEMA.names),
    unnest="items",
    id_order=LIST_SORT_KEYS,
)
PARAMS_SPEC = FlattenSpec(
    {
        **_get_event_expressions("event_id", "date_key"),
        "param_key": "entry.key",
        **_fields("entry.value", PARAM_VALUE_SCHEMA.names),
    },
    unnest="event_params",
    id_order=LIST_SORT_KEYS,
)
PROPERTIES_SPEC = FlattenSpec(
    {
        **_get_event_expressions("user_key", "date_key"),
        "property_key": "entry.key",
        **_fields("entry.value", PROPERTY_VALUE_SCHEMA.names),
    },
    unnest="user_properties",
)


def flatten_events(
    export: DataFrame, repeats: DuplicateIdentities | None = None, by_day: bool = False
) -> DataFrame:
    """Build the event fact table: one row of 66 columns per export row.

    ``date_key`` is the exported ``event_date``, a date in the property's time zone, or null if
    malformed. Pass ``repeats`` to reuse precomputed duplicate identity counts, and set
    ``by_day`` if the output will be written partitioned by day.
    """
    repeats = repeats or DuplicateIdentities.count(export)
    return EVENTS_SPEC.select(
        repeats.number(export.drop("user_properties"), FACT_SORT_KEYS, by_day)
    )


def flatten_events_without_ids(export: DataFrame) -> DataFrame:
    """Select the event fact columns except ``event_id``, plus the raw date, parameters and items.

    Only the id requires a shuffle, so this is a plain projection. Analyses of the raw export
    start here, and nested column pruning limits the scan to the fields they use.
    """
    columns = _get_event_expressions(
        *(name for name in FACT_EVENTS_SCHEMA.names if name != "event_id")
    )
    return export.selectExpr(
        *_build_select_list(columns), "event_date", "event_params", "items"
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export from ``data_dir`` and apply :func:`flatten_events_without_ids`."""
    return flatten_events_without_ids(inputs.export(spark, data_dir))


def select_event_arrays(export: DataFrame) -> DataFrame:
    """Select the columns needed by the item fact and parameter bridge tables.

    Events with empty arrays are kept so that the assigned ids match the event fact table.
    """
    return export.select(
        *IDENTITY_COLUMNS, "shard", "event_date", "event_params", "items"
    )


def flatten_event_items(export: DataFrame) -> DataFrame:
    """Build the item fact table: one row per line item of any event, with that event's id."""
    return ITEMS_SPEC.select(
        with_event_ids(select_event_arrays(export), LIST_SORT_KEYS)
    )


def flatten_event_params(export: DataFrame) -> DataFrame:
    """Build the parameter bridge table: one row per event parameter, with all four value fields."""
    return PARAMS_SPEC.select(
        with_event_ids(select_event_arrays(export), LIST_SORT_KEYS)
    )


def flatten_user_properties(export: DataFrame) -> DataFrame:
    """Build the property bridge table without a shuffle: one row per event and user property."""
    return PROPERTIES_SPEC.select(export)


def explode_items(*fields: str) -> Column:
    """Explode ``items`` with only the given fields, so that the rest are pruned from the scan."""
    return F.inline(
        F.arrays_zip(*(F.col(f"items.{field}").alias(field) for field in fields))
    )


def promote_params(
    export: DataFrame,
    params: Mapping[str, Param] = STANDARD_PARAMS,
    strict: bool = False,
) -> DataFrame:
    """Add a top-level column for each parameter in ``params``.

    For duplicate keys, the first entry is used. With ``strict``, duplicates fail the query instead.
    """
    if strict:
        error_message = F.concat(
            F.lit("repeated parameter key among "), F.to_json("event_params.key")
        )
        export = export.where(
            F.assert_true(
                ~has_duplicate_params(params.values()), error_message
            ).isNull()
        )
    return export.withColumns({name: param.value() for name, param in params.items()})
