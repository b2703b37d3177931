"""Entry points that run each analysis on the event export in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import (
    attribution,
    content,
    funnels,
    identity,
    markov,
    propensity,
    recommendations,
    retention,
    sales,
    segments,
    shifts,
    sketches,
)
from footfall.operators.flatten import read_events
from footfall.operators.measures import Facts
from footfall.operators.periods import get_default_period
from footfall.operators.queries import dim_item, dim_user, fact_sessions
from footfall.sources import inputs
from footfall.sources.folders import scratch_path
from footfall.sources.tables import StoredTable


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and drop-off for the product view, add-to-cart and purchase steps."""
    return funnels.event_funnel(read_events(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in the ordered view, cart, checkout and purchase funnel by device category."""
    return funnels.ordered_session_funnel(read_events(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue."""
    return sales.product_sales(read_events(spark, data_dir), dim_item(spark, data_dir))


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by brand, by category and by coupon."""
    return sales.sales_breakdown(
        read_events(spark, data_dir), dim_item(spark, data_dir)
    )


def carted_not_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart abandonment per product: sessions that added it but did not purchase it."""
    return sales.carted_not_bought(read_events(spark, data_dir))


def list_and_promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to the product list and promotion that last displayed the product."""
    return sales.placement_sales(read_events(spark, data_dir))


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue, with refunds applied to the original order date."""
    return sales.net_revenue_by_day(read_events(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, engagement, bounce rate and duration by landing page."""
    return content.landing_pages(fact_sessions(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users, entrances and engagement time by page."""
    return content.page_engagement(read_events(spark, data_dir))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entrances, page-to-page transitions and exits."""
    return content.page_flow(read_events(spark, data_dir))


def events_by_param(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (
        "search_term",
        "layout_variant",
        "payment_type",
        "percent_scrolled",
    ),
) -> DataFrame:
    """Aggregate events, users and revenue by custom parameter value."""
    return content.events_by_param(read_events(spark, data_dir), keys)


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users who returned on a later day with single-day users."""
    return retention.returning_users(dim_user(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-by-week retention and revenue for each weekly cohort."""
    return retention.cohort_retention(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user counts over the trailing 1, 7, 14 and 28 days for each date."""
    return retention.rolling_active_users(read_events(spark, data_dir))


def weekly_shift_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sources with a meaningful week-over-week change in sessions."""
    return shifts.weekly_shifts(
        Facts.from_events(read_events(spark, data_dir), ["source"])
    )


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch, last-touch and linear attribution by session source."""
    return attribution.compare_attribution(read_events(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each medium's removal effect on purchases in a Markov chain of user journeys."""
    return markov.markov_attribution(read_events(spark, data_dir))


def approx_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and channel, then roll the sketches up by day, week and month."""
    sketch_table = StoredTable(
        spark, scratch_path(spark, "daily-users"), sketches.DAILY_USERS
    )
    sites = inputs.sites(spark, data_dir)
    sketch_table.replace(
        sketches.daily_user_sketches(read_events(spark, data_dir), sites)
    )
    return sketches.users_by_period(sketch_table.read())


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of session duration and depth by device category."""
    return sketches.session_percentiles(read_events(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs with at least 0.5% of all page views."""
    return sketches.top_pages(read_events(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to a person based on shared account sign-ins."""
    return identity.stitch_identities(read_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions from the latest two weeks by purchase probability."""
    return propensity.purchase_propensity(read_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five behavioural segments."""
    return segments.user_segments(read_events(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, based on interactions before the latest two weeks."""
    period = get_default_period(fact_sessions(spark, data_dir))
    user_items = recommendations.interactions(
        read_events(spark, data_dir), period and period.start
    )
    return recommendations.recommend(user_items)
