"""Tests for reading daily shards, parsing raw JSON lines and managing scratch storage."""

from __future__ import annotations

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.session import run_concurrently
from footfall.sources import folders
from footfall.sources.export import is_read_by_day, read_export, write_shards
from footfall.sources.json_lines import ingest_lines, parse_lines
from footfall.sources.schema import EXPORT_SCHEMA, EXPORT_LINE_SCHEMA
from tests.compare import assert_rows_equal
from tests.events import days, event, create_export_df, item
from tests.odd_rows import generate_edge_case_events

# Synthetic payloads by expected parse status. Each invalid one has a single deliberate defect.
PAYLOADS = {
    "blank": [None, "", " \t\r\n"],
    "malformed": [
        " ",
        "timeout",
        '"heartbeat"',
        "null",
        "[{}]",
        '{"event_name":"a"',
        '{"event_name":"a"} trailing',
        '{"event_name":"a"}{"event_name":"b"}',
        "{},{}",
        '{},{"digest":"forged"}]',
        "{}}",
        "{'event_name':'a'}",
        '{"event_name":"a",}',
        '{"event_name":"line\nbreak"}',
        '{"event_value_in_usd":NaN}',
        '{"event_timestamp":01}',
        '{"event_timestamp":"text","event_name":',
    ],
    "bad_type": [
        '{"event_timestamp":"17"}',
        '{"event_timestamp":""}',
        '{"event_timestamp":1.5}',
        '{"event_timestamp":99999999999999999999}',
        '{"event_name":true}',
        '{"event_name":1.5}',
        '{"event_name":1e39}',
        '{"event_name":1.0}',
        '{"event_name":{"a":1}}',
        '{"event_value_in_usd":"NaN"}',
        '{"event_value_in_usd":"1.5"}',
        '{"geo":"here"}',
        '{"geo":""}',
        '{"geo":[]}',
        '{"items":{}}',
        '{"items":[1]}',
        '{"items":[{"item_id":"a"},{"item_id":["b"]}]}',
        '{"event_params":[{"key":"k","value":{"int_value":"1"}}]}',
    ],
    "ok": [
        "{}",
        ' \n{"event_name":null,"geo":null,"items":null}\t',
        '{"Event_Timestamp":"ignored","extra":{"deep":[true]},"shard":[]}',
        '{"event_value_in_usd":3,"user_ltv":{"revenue":1e3},"event_name":"NaN"}',
        '{"stream_id":-7,"user_id":123456789012345678901234567890}',
    ],
}


def to_json_df(df):
    return df.select(F.to_json(F.struct("*")))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_export_round_trips_through_daily_shards(spark, tmp_path, file_format):
    export_df = create_export_df(
        spark, generate_edge_case_events(seed=4, count=200, shards=list(days(4, 6)))
    )
    write_shards(export_df.withColumn("newer", F.lit(True)), str(tmp_path), file_format)
    (tmp_path / "shard=20210104" / "broken").write_text("never read")
    actual_df = read_export(spark, str(tmp_path), days(5, 9), file_format)
    assert actual_df.schema.simpleString() == EXPORT_SCHEMA.simpleString()
    assert is_read_by_day(actual_df.where("shard > ''")) and not is_read_by_day(
        export_df
    )
    assert_rows_equal(
        to_json_df(actual_df), to_json_df(export_df.where("shard > '20210104'"))
    )
    assert read_export(spark, str(tmp_path), days(20, 21), file_format).isEmpty()


def test_reads_daily_table_dumps_with_mixed_numeric_and_string_types(spark, tmp_path):
    consent = {"analytics_storage": "Yes"}
    strings_df = create_export_df(
        spark, [event(stream_id="web", privacy_info=consent, items=[item("x")])]
    )
    numeric_columns = {
        "stream_id": F.lit(7).cast("long"),
        "privacy_info": F.col("privacy_info").withField("analytics_storage", F.lit(1)),
        "items": F.transform(
            "items", lambda x: x.withField("item_list_index", F.lit(-3))
        ),
    }
    strings_df.withColumns(numeric_columns).drop("shard").write.parquet(
        str(tmp_path / "events_20210105")
    )
    strings_df.drop("shard").write.parquet(str(tmp_path / "events_20210106"))
    (tmp_path / "events_20210107").mkdir()
    actual_df = read_export(spark, str(tmp_path))
    assert actual_df.schema.simpleString() == EXPORT_SCHEMA.simpleString()
    assert_rows_equal(
        actual_df.select(
            "shard",
            "stream_id",
            "privacy_info.analytics_storage",
            "items.item_list_index",
        ),
        [("20210105", "7", "1", ["-3"]), ("20210106", "web", "Yes", [None])],
    )
    assert read_export(spark, str(tmp_path), days(7, 9)).isEmpty()


def test_read_export_raises_when_directory_has_no_shards(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))


def test_parse_lines_assigns_expected_status(spark):
    expected = [
        (payload, status)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    lines_df = spark.createDataFrame([row[:1] for row in expected], "payload string")
    assert_rows_equal(parse_lines(lines_df).select("payload", "status"), expected)


def test_large_integers_in_string_fields_keep_all_digits(spark):
    digits = "1234567890" * 6
    payload = f'{{"stream_id":{digits[:39]},"items":[{{"item_list_index":-{digits}}}]}}'
    parsed_df = parse_lines(spark.createDataFrame([(payload,)], "payload string"))
    actual_df = parsed_df.select(
        "status", "event.stream_id", "event.items.item_list_index"
    )
    assert_rows_equal(actual_df, [("ok", digits[:39], [f"-{digits}"])])


def test_ingest_lines_writes_export_and_rejected_lines_idempotently(spark, tmp_path):
    payloads = [
        '{"stream_id":7,"geo":{"country":"\\u00cele"}}',
        '{"geo":{"country":"Île"}}',
        "{",
    ]
    rows = [
        (n, "20210105", datetime.now(UTC), payload)
        for n, payload in enumerate(payloads)
    ]
    for _ in range(2):
        tables = ingest_lines(
            spark.createDataFrame(rows, EXPORT_LINE_SCHEMA), str(tmp_path)
        )
    export_df = read_export(spark, tables.events.path)
    assert_rows_equal(
        export_df.select("stream_id", "geo.country"), [("7", "Île"), (None, "Île")]
    )
    assert_rows_equal(
        tables.rejected.read().select("payload", "status"), [("{", "malformed")]
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(folders.CHECKPOINT_SETTING)
    (file,) = folders.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert f"{checkpoint_dir}/footfall-" in file


def test_scratch_scope_deletes_only_its_own_data(spark):
    def write_scratch_file() -> str:
        return folders.materialize(
            spark.range(1, numPartitions=1), "number"
        ).inputFiles()[0]

    existing_file = write_scratch_file()
    with folders.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    file_exists = [
        folders.exists(spark, file)
        for file in (existing_file, *scoped_files, write_scratch_file())
    ]
    assert file_exists == [True, False, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.scratch_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "anything"
        )
