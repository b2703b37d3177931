"""Fuzz JSON line parsing, checking statuses and values against Python's JSON parser.

All payloads are synthetic and intentionally corrupted.
"""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from footfall.sources.json_lines import parse_lines
from footfall.sources.schema import DOUBLE, EVENT_SCHEMA, LONG, STRING
from tests.events import jan
from tests.odd_rows import generate_edge_case_events

FUZZ_VALUES = [
    None,
    True,
    7,
    -7,
    2.5,
    1e30,
    2**63,
    "",
    "7",
    "NaN",
    [],
    [1],
    {},
    {"key": [{}]},
]
FUZZ_CHARACTERS = [
    '"',
    "\\",
    ",",
    ":",
    "{",
    "}",
    "[",
    "]",
    " ",
    "\n",
    "\x00",
    "é",
    "x",
    "",
]


def coerce_to_type(value: object, data_type: DataType) -> object:
    """Coerce a parsed JSON value to a Spark data type, raising TypeError if incompatible."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and type(value) is dict:
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and type(value) is list:
        return [coerce_to_type(element, data_type.elementType) for element in value]
    if data_type == STRING and type(value) in (str, int):
        return str(value)
    if data_type == DOUBLE and type(value) in (float, int):
        return float(value)
    if data_type == LONG and type(value) is int and -(2**63) <= value < 2**63:
        return value
    raise TypeError(value)


def get_expected_parse_result(payload: str) -> tuple[str, dict | None]:
    if not payload.strip(" \t\r\n"):
        return "blank", None
    try:
        document = json.loads(payload)
        return (
            ("ok", coerce_to_type(document, EVENT_SCHEMA))
            if type(document) is dict
            else ("malformed", None)
        )
    except json.JSONDecodeError:
        return "malformed", None
    except TypeError:
        return "bad_type", None


def replace_random_value(rng: Random, node: object) -> object:
    """Return a copy of a JSON document with one random value replaced, at any depth."""
    if not node or type(node) not in (dict, list) or rng.random() < 0.15:
        return rng.choice(FUZZ_VALUES)
    key = rng.choice(list(node) if type(node) is dict else range(len(node)))
    mutated = node.copy()
    mutated[key] = replace_random_value(rng, node[key])
    return mutated


def generate_corrupted_payloads(seed: int, events: int) -> list[str]:
    rng, payloads = Random(seed), []
    for row in generate_edge_case_events(seed, events, [jan(5)]):
        text = json.dumps(row, ensure_ascii=False)
        offset = rng.randrange(len(text))
        payloads += [
            text[:offset],
            text[:offset] + rng.choice(FUZZ_CHARACTERS) + text[offset + 1 :],
            text + rng.choice(FUZZ_CHARACTERS),
            json.dumps(replace_random_value(rng, row)),
            json.dumps(replace_random_value(rng, {"items": row["items"]})),
            json.dumps(
                replace_random_value(rng, {"event_params": row["event_params"]})
            ),
        ]
    return payloads


def test_parse_lines_matches_python_parser_on_corrupted_input(spark):
    lines_df = spark.createDataFrame(
        zip(generate_corrupted_payloads(seed=7, events=500)), "payload string"
    )
    parsed = parse_lines(lines_df).toArrow().to_pylist()
    assert {"ok", "malformed", "bad_type"} <= {line["status"] for line in parsed}
    for line in parsed:
        assert (line["status"], line["event"]) == get_expected_parse_result(
            line["payload"]
        ), line["payload"]
