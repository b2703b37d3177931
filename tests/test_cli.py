"""End-to-end CLI tests: shard, backfill, refresh, check, publish and report."""

from __future__ import annotations

import shlex
from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.cli import main
from footfall.functions.dates import DayRange, shard_name
from footfall.sources.inputs import DECLARED_SCHEMAS
from tests.events import arrow, event, jan, make_param, make_purchase_session


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(
        arrow([*make_purchase_session(), event(user="U2", day=6)]),
        tmp_path / "events.parquet",
    )

    def run_command(command: str) -> int:
        path_args = f"--export {tmp_path}/export --warehouse {tmp_path}/warehouse"
        return main(shlex.split(command.format(here=tmp_path, places=path_args)))

    assert (
        run_command("shard --input {here}/events.parquet --export {here}/export") == 0
    )
    return run_command


def test_export_to_report_end_to_end(spark, run, tmp_path, capsys):
    assert run("backfill {places} --start 2021-01-01 --end 2021-01-05") == 0
    assert (
        run(
            "refresh {places} --zone Europe/Berlin --now 2021-01-07T05:00Z --incremental"
        )
        == 0
    )
    assert run("check {places} --today 2021-01-07") == 0
    assert capsys.readouterr().out.count("PASS") == 24
    assert (
        run("report --warehouse {here}/warehouse --output {here}/page --device mobile")
        == 0
    )
    cards = spark.read.parquet(f"{tmp_path}/page/cards").orderBy("kpi_order").collect()
    assert [card.current_value for card in cards] == [1, None, 1, 1, 50]


def test_release_sql_and_saved_report_commands(spark, run, tmp_path, capsys):
    assert (
        run(
            "release {places} --start 2021-01-05 --end 2021-01-06 --output {here}/model"
        )
        == 0
    )
    assert capsys.readouterr().out == "published\n"
    statement = (
        "SELECT upper(device_category) FROM fact_sessions NATURAL JOIN dim_device"
    )
    assert run(f"sql {{places}} --statement '{statement}'") == 0
    assert "MOBILE" in capsys.readouterr().out

    selections = [{"selection_id": 7, "start_date": jan(6), "end_date": jan(6)}]
    pq.write_table(
        arrow(selections, DECLARED_SCHEMAS["report_selections"]), tmp_path / "saved"
    )
    command = "report --warehouse {here}/warehouse --selections {here}/saved --output {here}/p"
    assert run(command) == 0
    assert spark.read.parquet(f"{tmp_path}/p/trend").first()[:4] == (
        7,
        "Total users",
        jan(6),
        1.0,
    )


def test_validation_summary_is_not_truncated(run, tmp_path, capsys):
    shards = [shard_name(day) for day in DayRange(jan(7), date(2021, 2, 28))]
    invalid_event = event(
        at=None, event_date=None, params=[make_param("ga_session_id", 2)]
    )
    pq.write_table(
        arrow(invalid_event | {"shard": shard} for shard in shards), tmp_path / "more"
    )
    assert run("shard --input {here}/more --export {here}/export") == 0
    assert run("validate --export {here}/export --output {here}/problems") == 0
    stdout = capsys.readouterr().out
    assert all(stdout.count(shard) == 3 for shard in shards)


def test_order_stream_processes_available_data_and_stops(spark, run, tmp_path):
    assert (
        run("stream --table orders --input {here}/export --output {here}/orders") == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/orders/table").first().transaction_id
        == "T-1001"
    )


def test_failed_check_exits_nonzero_until_repaired(run):
    assert run("backfill {places} --start 2021-01-05 --end 2021-01-05") == 0
    assert run("reload {places} --start 2021-01-06 --end 2021-01-06") == 0
    assert run("check {places}") == 1
    assert run("repair {places} --start 2021-01-01 --end 2021-01-31") == 0
    assert run("check {places}") == 0


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load {places} --start 2021-01-06 --end 2021-01-05", "after its end"),
        ("refresh {places} --zone UTC --lookback-days 0", "at least one day"),
        ("reload {places} --start 2021-01-05", "both --start and --end"),
        ("build {places}", "no dated events"),
    ],
)
def test_rejected_commands_write_nothing(run, tmp_path, capsys, line, complaint):
    assert run(line) == 2
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()
