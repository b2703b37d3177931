"""Days, ranges of days and instants, all independent of the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows

# The export holds every instant as UTC epoch microseconds; these are lengths in that unit.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class DayRange:
    """The days from ``start`` to ``end``, both included. A reversed range cannot be made."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def ending(cls, end: date, days: int) -> DayRange:
        """The last ``days`` days up to and including ``end``."""
        return cls(end - timedelta(days - 1), end)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def previous(self) -> DayRange:
        """The range of the same length that ends on the day before this one starts."""
        return DayRange.ending(self.start - timedelta(1), len(self))

    def chunks(self, days: int | None = None) -> list[DayRange]:
        """Cut the range into runs of ``days`` days or, by default, into calendar months."""
        if days is not None and days < 1:
            raise ValueError(f"a chunk needs at least one day, not {days}")

        def chunk_of(day: date) -> int:
            return (
                day.year * 12 + day.month
                if days is None
                else (day - self.start).days // days
            )

        runs = (list(run) for _, run in groupby(self, chunk_of))
        return [DayRange(run[0], run[-1]) for run in runs]

    def covers(self, column: str = "date_key") -> Column:
        """True where a date column lies in the range."""
        return F.col(column).between(*bounds(self))

    def covers_shard(self, column: str = "shard") -> Column:
        """True where ``yyyyMMdd`` text lies in the range. Unparsed, so that scans can skip."""
        return F.col(column).between(shard_name(self.start), shard_name(self.end))


def day_literal(day: date | None) -> Column:
    """A day as a constant. PySpark's own conversion fails on placeholder years such as 0001."""
    return F.lit(day and day.isoformat()).cast("date")


def bounds(days: DayRange | None) -> tuple[Column, Column]:
    """The first and the last day of a range as constants, both null if there is no range."""
    return day_literal(days and days.start), day_literal(days and days.end)


def shard_name(day: date) -> str:
    """The ``yyyyMMdd`` name of a day's shard."""
    return day.isoformat().replace("-", "")


def parse_day_sql(text: str) -> str:
    """SQL for ``text`` as a date: null unless it is exactly eight digits that name a real day."""
    dashed = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    )
    return (
        f"IF({text} RLIKE r'^(?!0000)[0-9]{{8}}\\z', try_cast({dashed} AS DATE), NULL)"
    )


def parse_day(column: str) -> Column:
    """A ``yyyyMMdd`` text column as a date, null where it is malformed."""
    return F.expr(parse_day_sql(column))


def local_day(micros: Column, zone: str) -> Column:
    """The calendar day in ``zone`` on which an instant in epoch microseconds falls."""
    utc = F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date")


def time_bucket(micros: Column, length: int) -> Column:
    """The start of the epoch-aligned interval of ``length`` that holds an instant."""
    return micros - F.pmod(micros, F.lit(length))


def explode_days(first: Column, last: Column) -> Column:
    """One row per day from ``first`` to ``last``; none if either is null or they are reversed."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_periods(grains: Iterable[str]) -> Column:
    """One row of ``grain`` and ``period_start`` per grain, for the period around ``date_key``.

    A grain is ``day``, ``week`` (from Monday), ``month``, ``quarter`` or ``year``.
    """
    day = F.col("date_key")
    return explode_rows(
        {"grain": grain, "period_start": day if grain == "day" else F.trunc(day, grain)}
        for grain in grains
    )
