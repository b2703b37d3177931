"""Synthetic export rows sampled from small domains to make ties, nulls and boundaries common."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, StructType

from footfall.functions.dates import DAY, MINUTE, SECOND, shard_name
from footfall.functions.params import VALUE_FIELDS
from footfall.sources.schema import DOUBLE, EVENT_SCHEMA, LONG, STRING
from tests.events import arrow, timestamp_micros

VALUES_BY_TYPE = {
    STRING: ["", "a", "A", " a", "(not set)", "é", "～", "\U0001f600"],
    LONG: [0, 1, 2],
    DOUBLE: [0.0, 0.01, 0.1, 0.2, 19.99, -5.5, 123456.789012],
}
VALUES_BY_FIELD = {
    "event_name": [
        *["view_item", "add_to_cart", "begin_checkout", "purchase"] * 3,
        *[
            "page_view",
            "screen_view",
            "first_visit",
            "first_open",
            "refund",
            "Purchase",
            "",
        ],
        *["view_item_list", "view_promotion"],
    ],
    "user_pseudo_id": ["busy"] * 8 + ["", "a", "A", "b", "c", "d", "～", "\U0001f600"],
    "user_id": [None] * 150 + ["", "a", "x", "y", "z"],
    "transaction_id": ["", "(not set)", *(f"T{i}" for i in range(40))],
    "event_server_timestamp_offset": [0, -DAY, SECOND, 5 * DAY],
    "category": ["", "mobile", "Mobile", "tablet", "Unknown"],
    "source": [
        "",
        "(direct)",
        "SEEKOLO.example",
        "www.seekolo",
        "m.q.example",
        "pn",
        "q.",
        "sms",
    ],
    "medium": ["", "(none)", "CPM", "paid", "push\n", "e mail", "referral"],
    "name": ["", "eshop", "workshop", "a\nshop", "cross-network"],
    "page_location": ["", "/a", "/a/", "/A", "/a?x=1#y", "/a#y?x", "?", "/a\n?x"],
    "session_engaged": ["1", "0", " 1", ""],
    "ga_session_id": [-7, 0, 1, 1736200000],
}
PARAM_KEYS = {
    "string_value": "page_location page_title session_engaged search_term source medium".split(),
    "int_value": "ga_session_number entrances engagement_time_msec percent_scrolled".split(),
    "double_value": ["value", "", None],
}
TIMESTAMP_OFFSETS = [
    0,
    1,
    10 * SECOND,
    30 * MINUTE,
    30 * MINUTE + 1,
    60 * MINUTE + 2,
    14 * 60 * MINUTE,
]
BAD_DATES = [
    None,
    "",
    "20250230",
    "2025-01-07",
    "2025017",
    "20250107\n",
    "２０２５０１０７",
]


def _generate_value(rng: Random, field_name: str | None, data_type: DataType) -> object:
    if rng.random() < 0.12:
        return None
    if isinstance(data_type, ArrayType):
        return [
            _generate_record(rng, data_type.elementType)
            for _ in range(rng.randrange(3))
        ]
    if isinstance(data_type, StructType):
        return _generate_record(rng, data_type)
    return rng.choice(VALUES_BY_FIELD.get(field_name, VALUES_BY_TYPE[data_type]))


def _generate_record(rng: Random, schema: StructType) -> dict:
    return {
        field.name: _generate_value(rng, field.name, field.dataType) for field in schema
    }


def _generate_params(rng: Random) -> list[dict]:
    param_specs = [("ga_session_id", "int_value")] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    for value_field in rng.choices(list(PARAM_KEYS), [4, 2, 1], k=rng.randrange(6)):
        param_specs.append((rng.choice(PARAM_KEYS[value_field]), value_field))
    field_types = dict(zip(VALUE_FIELDS, (STRING, LONG, DOUBLE, DOUBLE)))
    entries = []
    for key, value_field in param_specs:
        random_field = rng.choice(VALUE_FIELDS)
        well_typed = {value_field: _generate_value(rng, key, field_types[value_field])}
        mistyped = {random_field: _generate_value(rng, None, field_types[random_field])}
        entries.append(
            {"key": key, "value": rng.choice([well_typed] * 20 + [mistyped, None])}
        )
    return entries


def generate_edge_case_events(seed: int, count: int, shards: list[date]) -> list[dict]:
    rng, rows = Random(seed), []
    while len(rows) < count:
        day = rng.choice(shards)
        row = _generate_record(rng, EVENT_SCHEMA) | {"shard": shard_name(day)}
        bad_date = rng.choice([*BAD_DATES, shard_name(day - timedelta(1))])
        row["event_date"] = bad_date if rng.random() < 0.1 else row["shard"]
        has_timestamp = rng.random() > 0.05
        row["event_timestamp"] = (
            timestamp_micros(day) + rng.choice(TIMESTAMP_OFFSETS)
            if has_timestamp
            else None
        )
        row["event_params"] = _generate_params(rng) if rng.random() > 0.05 else None
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
        if rng.random() < 0.05:
            rows.append(row | {"shard": shard_name(rng.choice(shards))})
    return rows


def write_edge_case_dataset(
    source_dir: Path, output_dir: Path, seed: int = 1, count: int = 1_500
) -> None:
    """Copy a dataset directory, appending edge-case rows to both exports."""
    end_date = date(2025, 1, 9)
    shards = {
        "export_events": [
            end_date - timedelta(age) for age in (0, 2, 3, 4, 13, 14, 27, 30, 32, 60)
        ],
        "export_restated": [end_date - timedelta(age) for age in (-1, 0, 2)],
    }
    for path in source_dir.glob("*.parquet"):
        if path.stem in shards:
            edge_cases = arrow(
                generate_edge_case_events(seed, count, shards[path.stem])
            )
            combined = pa.concat_tables(
                [pq.read_table(path), edge_cases], promote_options="default"
            )
            pq.write_table(combined, output_dir / path.name)
        else:
            shutil.copyfile(path, output_dir / path.name)
