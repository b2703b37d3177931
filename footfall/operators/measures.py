"""The eight base measures, grouped by any attributes that events and sessions share.

Conventions for all measures:

* A count or sum over no rows is null, as is a ratio with a null operand or a zero denominator.
* User counts are exact distinct counts, with all null user keys counted as one user.
* An event is grouped by its own date and attributes, a session by those of its first event.
  A group can therefore have purchases but no sessions, and the conversion rate can exceed 1.
* Subtotals are computed from the facts, never summed or averaged from other result rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import SiteLists, with_channel
from footfall.functions.dates import DayRange
from footfall.functions.events import FIRST_VISIT_EVENTS, blank_as_null, has_event_name
from footfall.functions.numbers import to_money
from footfall.functions.rows import explode_rows, union_by_name
from footfall.operators.sessions import to_partial_sessions, sessions_from_parts
from footfall.operators.star import Model, get_date_range, star_join
from footfall.sources.model_schema import CHANNEL_COLUMN

# Report aliases for model columns. Unlisted columns keep their own name.
ATTRIBUTE_COLUMNS = {
    "source": "traffic_source",
    "medium": "traffic_medium",
    "campaign": "traffic_campaign",
    "channel": CHANNEL_COLUMN,
}
TRAFFIC_ATTRIBUTE_NAMES = ("source", "medium", "campaign")


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over :class:`Facts`, with flags for the inputs it requires."""

    sql: str
    per_user: bool = False
    uses_sessions: bool = False


MEASURES = {
    "total_users": Measure("sum(users)", per_user=True),
    "new_users": Measure("sum(new_users)", per_user=True),
    "sessions": Measure("sum(sessions)", uses_sessions=True),
    "purchases": Measure("sum(purchases)"),
    "revenue": Measure("double(sum(revenue))"),
    "ecvr": Measure("sum(purchases) / sum(sessions)", uses_sessions=True),
    "engagement_rate": Measure(
        "sum(engaged_sessions) / sum(sessions)", uses_sessions=True
    ),
    "revenue_per_user": Measure("double(sum(revenue)) / sum(users)", per_user=True),
}

# The five headline KPIs in display order, mapped to their measures.
KPIS = {
    "Total users": "total_users",
    "New users": "new_users",
    "Ecommerce purchases": "purchases",
    "ECVR": "ecvr",
    "Purchase revenue": "revenue",
}

SESSION_COUNTS = ("sessions", "engaged_sessions")


def _resolve_column_names(attributes: Sequence[str]) -> list[str]:
    return [ATTRIBUTE_COLUMNS.get(name, name) for name in attributes]


def _conform_attributes(df: DataFrame, attributes: Sequence[str]) -> list[Column]:
    dtypes = dict(df.dtypes)
    return [
        (blank_as_null(column) if dtypes[column] == "string" else F.col(column)).alias(
            name
        )
        for name, column in zip(attributes, _resolve_column_names(attributes))
    ]


def _project_event_metrics(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return events.select(
        *(name for name in ("date_key", "event_date") if name in events.columns),
        *_conform_attributes(events, attributes),
        "user_key",
        F.when(has_event_name(*FIRST_VISIT_EVENTS), 1).alias("new_users"),
        F.when(has_event_name("purchase"), 1).alias("purchases"),
        to_money("purchase_revenue_in_usd").alias("revenue"),
    )


def _project_session_metrics(
    sessions: DataFrame, attributes: Sequence[str], is_session: Column | bool = True
) -> DataFrame:
    return sessions.select(
        "date_key",
        *_conform_attributes(sessions, attributes),
        F.when(F.lit(is_session), 1).alias("sessions"),
        F.when(F.col("is_engaged") & is_session, 1).alias("engaged_sessions"),
    )


@dataclass(frozen=True)
class Facts:
    """Events and sessions with conformed attribute names, projected to the measures' inputs.

    Untransformed facts also offer two shortcuts for finding the dates with data. ``stored_days``
    is the partition column of a stored fact table. ``timeline`` holds the sessions plus sessionless
    events (with null counts), so that the sessionization pass covers every date.
    """

    events: DataFrame
    sessions: DataFrame
    timeline: DataFrame | None = None
    stored_days: DataFrame | None = None

    @classmethod
    def from_events(cls, events: DataFrame, attributes: Sequence[str] = ()) -> Facts:
        """Build facts from flat events. Sessions inherit first-event attributes without a join."""
        sessions = sessions_from_parts(
            to_partial_sessions(events, _resolve_column_names(attributes), strays=True)
        )
        is_session = F.col("session_id").isNotNull()
        return cls(
            _project_event_metrics(events, attributes),
            _project_session_metrics(sessions.where(is_session), attributes),
            _project_session_metrics(sessions, attributes, is_session),
        )

    @classmethod
    def from_model(cls, model: Model, attributes: Sequence[str] = ()) -> Facts:
        """Build facts from a stored or published model, with conformed dimension attributes."""
        columns = _resolve_column_names(attributes)
        events = _project_event_metrics(
            star_join(model, "fact_events", columns), attributes
        )
        sessions = _project_session_metrics(
            star_join(model, "fact_sessions", columns), attributes
        )
        return cls(
            events, sessions, stored_days=model["fact_events"].select("date_key")
        )

    def history(self) -> DayRange | None:
        """Return the date range of the events, or None if no event has a date."""
        return get_date_range(
            self.events if self.stored_days is None else self.stored_days
        )

    def during(self, date_range: DayRange | None) -> Facts:
        """Filter events and sessions to a date range. None matches no rows.

        Events from the export are also filtered on the raw ``event_date``. The result is the
        same, but predicate pushdown lets the scan skip files and row groups for other dates.
        """
        filtered = self.where(date_range.covers() if date_range else F.lit(False))
        if date_range and "event_date" in self.events.columns:
            return replace(
                filtered,
                events=filtered.events.where(date_range.covers_shard("event_date")),
            )
        return filtered

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Facts:
        """Apply the same transformation to events and sessions."""
        return Facts(func(self.events), func(self.sessions))

    def where(self, condition: Column) -> Facts:
        """Filter events and sessions by a condition on their attributes."""
        return self.transform(lambda df: df.where(condition))

    def derive(self, **attributes: Column) -> Facts:
        """Add or replace attributes."""
        return self.transform(lambda df: df.withColumns(attributes))

    def arrivals_and_orders(self) -> Facts:
        """Filter events to first visits and purchases, as needed for new users and conversion."""
        is_first_visit_or_purchase = (
            F.col("new_users").isNotNull() | F.col("purchases").isNotNull()
        )
        return replace(self, events=self.events.where(is_first_visit_or_purchase))

    def users_by(self, *attributes: str) -> DataFrame:
        """Aggregate events by user and the given attributes."""
        return self.events.groupBy(*attributes, "user_key").agg(
            F.max("new_users").alias("new_users"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )

    def sessions_by(self, *attributes: str) -> DataFrame:
        """Aggregate session counts by the given attributes."""
        return self.sessions.groupBy(*attributes).agg(
            *(F.sum(name).alias(name) for name in SESSION_COUNTS)
        )

    def rolled_up(self, *attributes: str) -> Facts:
        """Pre-aggregate by these attributes to the coarsest grain that supports every measure.

        Call this before a transformation that is expensive per row or that fans out rows.
        """
        return Facts(self.users_by(*attributes), self.sessions_by(*attributes))

    def with_channel(self, sites: SiteLists, *extra_attributes: str) -> Facts:
        """Pre-aggregate the facts, then derive ``channel`` from ``TRAFFIC_ATTRIBUTE_NAMES``."""
        rolled_up = self.rolled_up(*TRAFFIC_ATTRIBUTE_NAMES, *extra_attributes)
        return rolled_up.transform(
            lambda df: with_channel(df, sites, columns=TRAFFIC_ATTRIBUTE_NAMES)
        )

    def in_grouping_sets(self, grouping_sets: Sequence[Sequence[str]]) -> Facts:
        """Replicate rows for each grouping set.

        Attributes outside the set are null and have their ``all_<name>`` flag set to true.
        """
        attributes = list(
            dict.fromkeys(name for names in grouping_sets for name in names)
        )
        flags = explode_rows(
            {f"all_{name}": name not in names for name in attributes}
            for names in grouping_sets
        )
        return self.transform(lambda df: df.select("*", flags)).derive(
            **{name: F.when(~F.col(f"all_{name}"), F.col(name)) for name in attributes}
        )

    def with_total(self, by: str) -> Facts:
        """Add a grand total group over ``by``, distinguished from null values by ``is_total``."""
        return self.in_grouping_sets([[by], []]).derive(is_total=F.col(f"all_{by}"))

    def including(self, **group: object) -> Facts:
        """Add a placeholder row so that the group appears in the measures even if it is empty."""
        one_row = self.sessions.sparkSession.range(1, numPartitions=1)
        placeholder = one_row.select(
            *(F.lit(value).alias(name) for name, value in group.items())
        )
        return replace(self, sessions=union_by_name([self.sessions, placeholder]))


def compute_measures(
    facts: Facts, by: Sequence[str] = (), names: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Compute the named measures across events and sessions, grouped by the ``by`` columns.

    Events and sessions are unioned and aggregated together, which acts as a null-safe full outer
    join in a single shuffle. Distinct users are counted by pre-aggregating events to one row per
    group and user, which also distributes a skewed group across all tasks.
    """
    measures = {name: MEASURES[name] for name in names}
    df = facts.events
    if any(measure.per_user for measure in measures.values()):
        df = facts.users_by(*by).withColumn("users", F.lit(1))
    if any(measure.uses_sessions for measure in measures.values()):
        df = union_by_name([df, facts.sessions])
    return df.groupBy(*by).agg(
        *(F.expr(measure.sql).alias(name) for name, measure in measures.items())
    )


def compute_measures_with_total(facts: Facts, by: str) -> DataFrame:
    """Compute the measures per value of ``by``, plus a grand total row flagged ``is_total``."""
    return compute_measures(
        facts.with_total(by).including(is_total=True), ["is_total", by]
    )


def unpivot_kpis(**prefixes: str) -> Column:
    """Unpivot measures into one row per headline KPI, with its ``kpi_order`` and ``kpi``.

    Each keyword argument maps an output column to the prefix of its source measure columns.
    """
    structs = []
    for order, (kpi, measure) in enumerate(KPIS.items()):
        values = (
            f"double({prefix}{measure}) AS {name}" for name, prefix in prefixes.items()
        )
        structs.append(
            f"struct({order}L AS kpi_order, '{kpi}' AS kpi, {', '.join(values)})"
        )
    return F.expr(f"inline(array({', '.join(structs)}))")
