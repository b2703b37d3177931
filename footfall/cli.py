"""Load, check and report on a web and app event export."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial
from zoneinfo import ZoneInfoNotFoundError

from pyspark.sql import DataFrame, Row, SparkSession

from footfall.catalog import describe_queries, named_queries
from footfall.functions.channels import DEFAULT_SITES, SiteLists
from footfall.functions.dates import DayRange
from footfall.functions.selection import Selection
from footfall.operators.measures import KPIS, Facts
from footfall.plans import build, load, publish, refresh, release, repair
from footfall.quality import export_checks, rules, verification
from footfall.session import local_settings, get_spark_session
from footfall.sources.export import FORMATS, read_export, write_shards
from footfall.sources.json_lines import ingest_lines
from footfall.sources.schema import EXPORT_SCHEMA, EXPORT_LINE_SCHEMA
from footfall.sources.warehouse import Warehouse
from footfall.streaming import days, totals, visits
from footfall.streaming.feeds import FileSource

# Number of result rows to show when no output directory is given.
PREVIEW_ROWS = 100

STREAMS = {
    "days": days.follow_days,
    "sessions": visits.follow_sessions,
    "carts": visits.follow_abandoned_carts,
    "channels": totals.follow_channel_totals,
    "orders": totals.follow_orders,
    "hours": totals.follow_hourly_totals,
}

OPTIONS = {
    "export": {"help": "folder with one subfolder per day"},
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the export's files",
    },
    "warehouse": {"help": "folder of the stored model"},
    "input": {"help": "Parquet files or folder to read"},
    "output": {"help": "folder to write to"},
    "start": {"type": date.fromisoformat, "help": "first day, such as 2024-11-01"},
    "end": {"type": date.fromisoformat, "help": "last day, included"},
    "today": {
        "type": date.fromisoformat,
        "help": "the current day; by default the clock's",
    },
    "sites": {
        "help": "Parquet table of site and category; by default well-known public sites"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad dates and repeated parameter keys",
    },
    "chunk-days": {"type": int, "help": "days per chunk; by default calendar months"},
    "resume": {
        "action": "store_true",
        "help": "skip the chunks that an earlier run finished",
    },
    "zone": {"help": "the property's time zone, such as Europe/Berlin"},
    "lookback-days": {"type": int, "default": refresh.DEFAULT_LOOKBACK_DAYS},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the current instant, with its UTC offset",
    },
    "incremental": {
        "action": "store_true",
        "help": "merge sessions and users, do not rebuild",
    },
    "device": {
        "action": "append",
        "default": [],
        "help": "a device category; may be repeated",
    },
    "country": {
        "action": "append",
        "default": [],
        "help": "a country; may be repeated",
    },
    "kpi": {"choices": list(KPIS), "default": "Total users"},
    "selections": {
        "help": "Parquet table of saved selections, to report on all of them at once"
    },
    "waive": {
        "action": "append",
        "default": [],
        "help": "a test that may fail; may be repeated",
    },
    "statement": {"help": "SQL over the twelve tables of the model"},
    "table": {"choices": list(STREAMS), "help": "what the stream keeps current"},
    "every": {
        "help": 'interval such as "5 minutes"; by default catch up once and stop'
    },
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "a query listed below",
    },
    "cores": {"type": int, "help": "run on this machine with so many cores"},
}

# Maps each command to its (required, optional) options.
COMMAND_OPTIONS = {
    "shard": ("input export", "format"),
    "ingest": ("input output", ""),
    "validate": ("export output", "format start end strict"),
    "load": ("export warehouse start end", "format strict"),
    "reload": ("export warehouse", "format start end"),
    "build": ("export warehouse", "format sites today"),
    "backfill": ("export warehouse start end", "format chunk-days resume sites today"),
    "refresh": ("export warehouse zone", "format lookback-days now incremental sites"),
    "repair": ("export warehouse start end", "format sites today"),
    "verify": ("export warehouse", "format"),
    "check": ("export warehouse", "format today"),
    "publish": ("export warehouse output", "format"),
    "release": ("export warehouse output", "format start end waive sites today"),
    "report": ("warehouse output", "start end device country selections kpi"),
    "sql": ("export warehouse statement", "format output"),
    "stream": ("table input output", "every sites"),
    "query": ("name input", "output"),
}


class Commands:
    """CLI handlers, one method per command. An integer return value sets the exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark, self.options = spark, options

    def shard(self) -> None:
        """Write an events table with a shard column as an export partitioned by day."""
        events = self.spark.read.parquet(self.options.input)
        write_shards(events, self.options.export, self.options.format)

    def ingest(self) -> None:
        """Parse a table of raw JSON lines into an export and quarantine invalid lines."""
        result = ingest_lines(
            self.spark.read.parquet(self.options.input), self.options.output
        )
        _print_summary(
            result.rejected.read()
            .groupBy("shard", "status")
            .count()
            .orderBy("shard", "status")
        )

    def validate(self) -> None:
        """Find export rows that would fail a strict load or lose a value."""
        export = self._export(self._days())
        options = self.options
        problems = export_checks.validate_export(export, options.output, options.strict)
        _print_summary(problems.orderBy("shard", "problem"))

    def load(self) -> None:
        """Overwrite a date range in the event fact table."""
        date_range = self._days()
        load.load_days(
            self._export(date_range), self._warehouse(), date_range, self.options.strict
        )

    def reload(self) -> None:
        """Overwrite the entire event fact table."""
        load.full_reload(self._export(self._days()), self._warehouse())

    def build(self) -> None:
        """Rebuild the sessions and dimensions from the event fact table."""
        build.build_model(
            self._export(), self._warehouse(), self._sites(), self.options.today
        )

    def backfill(self) -> None:
        """Load history in chunks, then build the model."""
        refresh.backfill(
            self._export(),
            self._warehouse(),
            self._days(),
            self.options.chunk_days,
            self.options.resume,
            self._sites(),
            self.options.today,
        )

    def refresh(self) -> None:
        """Reload the most recent complete days, then update the model."""
        refresh.daily_refresh(
            self._export(),
            self._warehouse(),
            self.options.zone,
            self.options.lookback_days,
            self.options.now,
            self._sites(),
            self.options.incremental,
        )

    def repair(self) -> None:
        """Reload days that no longer match the export and rebuild the model if any are found."""
        repaired = repair.repair_days(
            self._export(self._days()), self._warehouse(), self._days()
        )
        _print_summary(repaired.orderBy("date_key"))
        if not repaired.isEmpty():
            self.build()

    def verify(self) -> None:
        """Show row counts, duplicate IDs, dimension keys, orphans and platforms."""
        model = build.open_model(self._export(), self._warehouse())
        _print_summary(verification.verify_model(model).orderBy("section", "subject"))

    def check(self) -> int:
        """Run the data quality rules on the model; exit with code 1 if any fail."""
        export = self._export()
        model = build.open_model(export, self._warehouse())
        report = _print_summary(rules.quality_report(model, export, self._today()))
        return int(any(result.status == "FAIL" for result in report))

    def publish(self) -> None:
        """Write the slim model for a reporting tool."""
        model = build.open_model(self._export(), self._warehouse())
        publish.publish_model(model, self.options.output)

    def release(self) -> int:
        """Refresh an optional date range, then publish, or exit with code 1 if a rule fails."""
        options = self.options
        warehouse = self._warehouse()
        date_args = self._days(), self._today()
        failures = release.release(
            self._export(),
            warehouse,
            options.output,
            *date_args,
            options.waive,
            self._sites(),
        )
        print(
            f"not published, because of {', '.join(failures)}"
            if failures
            else "published"
        )
        return int(bool(failures))

    def report(self) -> None:
        """Write the tables for the user acquisition page, by default for the last two weeks."""
        options = self.options
        selection = Selection(self._days(), options.device, options.country)
        model = build.read_stored_tables(self._warehouse())
        if options.selections:
            if selection.days or selection.conditions():
                raise ValueError("saved selections bring their own days and filters")
            saved_selections = self.spark.read.parquet(options.selections)
            publish.write_saved_pages(
                model, saved_selections, options.output, options.kpi
            )
            return
        facts = Facts.from_model(model, publish.get_page_attributes(selection))
        page = publish.write_acquisition_page(
            facts, options.output, selection, options.kpi
        )
        _print_summary(page["cards"].orderBy("kpi_order"))
        _print_summary(page["quality"].orderBy("quality_rank"))

    def sql(self) -> None:
        """Run SQL on the stored model; preview the result or write it to a new directory."""
        self._deliver(
            build.query_model(self._export(), self._warehouse(), self.options.statement)
        )

    def stream(self) -> None:
        """Update a table by streaming the files that arrive in a directory."""
        table = self.options.table
        start_stream = STREAMS[self.options.table]
        if table == "channels":
            start_stream = partial(start_stream, sites=self._sites())
        source = FileSource(
            self.spark,
            self.options.input,
            EXPORT_LINE_SCHEMA if table == "hours" else EXPORT_SCHEMA,
        )
        start_stream(
            source, self.options.output, self.options.every
        ).query.awaitTermination()

    def query(self) -> None:
        """Run a named query on a data directory; preview the result or write it to a new path."""
        self._deliver(
            named_queries()[self.options.name](self.spark, self.options.input)
        )

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(PREVIEW_ROWS, truncate=False)

    def _today(self) -> date:
        return self.options.today or datetime.now(UTC).date()

    def _days(self) -> DayRange | None:
        start, end = self.options.start, self.options.end
        if (start is None) != (end is None):
            raise ValueError("give both --start and --end, or neither")
        return start and DayRange(start, end)

    def _export(self, date_range: DayRange | None = None) -> DataFrame:
        return read_export(
            self.spark, self.options.export, date_range, self.options.format
        )

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _sites(self) -> SiteLists:
        path = self.options.sites
        return self.spark.read.parquet(path) if path else DEFAULT_SITES


def _print_summary(summary: DataFrame) -> list[Row]:
    """Collect, print and return all summary rows. Expects only a few per day, table or rule."""
    rows = summary.collect()
    cells = (["" if value is None else str(value) for value in row] for row in rows)
    lines = [summary.columns, *cells]
    widths = [max(map(len, column)) for column in zip(*lines)]
    for line in lines:
        print("  ".join(map(str.ljust, line, widths)).rstrip())
    return rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (required, optional) in COMMAND_OPTIONS.items():
        help_text = inspect.getdoc(getattr(Commands, name))
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=describe_queries() if name == "query" else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in [*optional.split(), "cores"]:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 2 for invalid arguments or input."""
    options = _build_parser().parse_args(argv)
    settings = local_settings(options.cores) if options.cores else {}
    spark = SparkSession.getActiveSession() or get_spark_session(settings)
    try:
        return getattr(Commands(spark, options), options.command)() or 0
    except (
        ValueError,
        FileNotFoundError,
        ZoneInfoNotFoundError,
        build.EmptyFactError,
    ) as error:
        print(f"footfall {options.command}: {error}", file=sys.stderr)
        return 2
