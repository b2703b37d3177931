"""Product sales, cart abandonment and net revenue after refunds.

View, cart and refund events also carry line items, so sales are filtered to purchase events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import has_order_id, has_event_name
from footfall.functions.numbers import to_money, money_sum, null_as_zero, ratio
from footfall.functions.rows import explode_rows, union_by_name
from footfall.operators.flatten import explode_items
from footfall.operators.ranking import rank_by
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.skew import with_running_totals
from footfall.sources.folders import materialize

# Maps each placement type to its impression event and the item field holding the placement ID.
PLACEMENTS = {
    "list": ("view_item_list", "item_list_id"),
    "promotion": ("view_promotion", "promotion_id"),
}


def _with_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    return sales.join(
        products.withColumnRenamed("item_key", "item_id"), "item_id", "left"
    )


def product_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue, using their current names from the ``products`` dimension."""
    purchases = events.where(has_event_name("purchase"))
    line_items = purchases.select(
        explode_items("item_id", "quantity", "item_revenue_in_usd")
    )
    distinct_order_items = purchases.select(
        F.explode(F.array_distinct("items.item_id")).alias("item_id"),
        F.lit(1).alias("order"),
    )
    sales = (
        union_by_name([line_items, distinct_order_items])
        .groupBy("item_id")
        .agg(
            F.sum("quantity").alias("units"),
            money_sum("item_revenue_in_usd").alias("revenue_usd"),
            F.count("order").alias("purchases"),
        )
    )
    return _with_product(sales, products).select(
        "item_id",
        "item_name",
        "item_brand",
        "item_category",
        "units",
        "revenue_usd",
        "purchases",
        rank_by("revenue_usd").alias("revenue_rank"),
    )


def sales_breakdown(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by current brand, current category and coupon; each has the same total."""
    line_items = events.where(has_event_name("purchase")).select(
        explode_items("item_id", "coupon", "quantity", "item_revenue_in_usd")
    )
    sales = line_items.groupBy("item_id", "coupon").agg(
        F.count("*").alias("item_lines"),
        F.sum("quantity").alias("units"),
        F.sum(to_money("item_revenue_in_usd")).alias("revenue"),
    )
    columns = {"brand": "item_brand", "category": "item_category", "coupon": "coupon"}
    members = explode_rows(
        {"breakdown": name, "member": F.col(c)} for name, c in columns.items()
    )
    # Coupon cardinality can match the order count, so use a scalar subquery instead of a window.
    total_revenue = line_items.agg(money_sum("item_revenue_in_usd")).scalar()
    return (
        _with_product(sales, products)
        .select("*", members)
        .groupBy("breakdown", "member")
        .agg(
            F.sum("item_lines").alias("item_lines"),
            F.count_distinct("item_id").alias("products"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue_usd"),
        )
        .withColumn("revenue_share", ratio("revenue_usd", total_revenue))
    )


def carted_not_bought(events: DataFrame) -> DataFrame:
    """Count add-to-cart sessions per product, and how many of them did not purchase it."""
    return (
        events.where(
            has_event_name("add_to_cart", "purchase") & F.col("session_id").isNotNull()
        )
        .select(*SESSION_KEY, "event_name", explode_items("item_id"))
        .where(F.col("item_id").isNotNull())
        .groupBy(*SESSION_KEY, "item_id")
        .agg(
            F.bool_or(has_event_name("add_to_cart")).alias("carted"),
            F.bool_or(has_event_name("purchase")).alias("bought"),
        )
        .where("carted")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("carted_sessions"),
            F.count_if(~F.col("bought")).alias("abandoned_sessions"),
        )
        .withColumn("abandon_rate", ratio("abandoned_sessions", "carted_sessions"))
    )


def placement_sales(events: DataFrame) -> DataFrame:
    """Return impressions and last-touch attributed sales per product list and promotion.

    Within each session, product and placement type, a running impression count tags every sale
    with the index of the preceding impression. Grouping on that index avoids a pairwise join.
    """
    impression_events, id_fields = zip(*PLACEMENTS.values())
    is_sale = has_event_name("purchase")
    keys = [*SESSION_KEY, "item_id", "kind"]
    order_by = ["event_timestamp", "is_sale", "placement"]
    placement_rows = explode_rows(
        {
            "kind": kind,
            "applies": is_sale | has_event_name(event),
            "placement": F.when(~is_sale, F.col(field)),
        }
        for kind, (event, field) in PLACEMENTS.items()
    )
    event_totals = (
        events.where(has_event_name("purchase", *impression_events))
        .select("*", explode_items("item_id", "item_revenue_in_usd", *id_fields))
        .dropna(subset=[*SESSION_KEY, "event_timestamp", "item_id"])
        .select("*", placement_rows, is_sale.alias("is_sale"))
        .where("applies")
        .groupBy(*keys, *order_by)
        .agg(
            F.count_if(~is_sale).alias("impressions"),
            F.count_if(is_sale).alias("sold_lines"),
            F.sum(F.when(is_sale, to_money("item_revenue_in_usd"))).alias("revenue"),
        )
    )
    increments = {"shown": (~F.col("is_sale")).cast("int")}
    sums = [
        F.sum(name).alias(name) for name in ("impressions", "sold_lines", "revenue")
    ]
    return (
        with_running_totals(
            materialize(event_totals, "placements"), keys, order_by, increments
        )
        .where(F.col("shown") > 0)
        .groupBy(*keys, "shown")
        .agg(F.max("placement").alias("placement"), *sums)
        .groupBy("kind", "placement", *SESSION_KEY)
        .agg(*sums)
        .groupBy("kind", "placement")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.count("*").alias("sessions"),
            F.sum("sold_lines").alias("sold_lines"),
            F.count_if(F.col("sold_lines") > 0).alias("buying_sessions"),
            null_as_zero(money_sum("revenue")).alias("revenue_usd"),
        )
    )


def net_revenue_by_day(events: DataFrame) -> DataFrame:
    """Return daily revenue, shipping and tax, with refunds attributed to the original order date.

    Unmatched refunds keep their own date. Rows are pre-aggregated by order and day, so even a
    heavily reused order ID adds at most two rows per day to its window partition.
    """
    amounts = {
        "revenue_usd": ("purchase", "purchase_revenue_in_usd"),
        "shipping_usd": ("purchase", "shipping_value_in_usd"),
        "tax_usd": ("purchase", "tax_value_in_usd"),
        "refund_usd": ("refund", "refund_value_in_usd"),
    }
    daily_orders = (
        events.where(
            has_event_name("purchase", "refund") & F.col("date_key").isNotNull()
        )
        .withColumn("order_id", F.when(has_order_id(), F.col("transaction_id")))
        .groupBy("order_id", "date_key", "event_name")
        .agg(
            F.count_if(has_event_name("purchase")).alias("purchases"),
            F.count_if(has_event_name("refund")).alias("refunds"),
            *(
                null_as_zero(
                    F.sum(F.when(has_event_name(event), to_money(column)))
                ).alias(name)
                for name, (event, column) in amounts.items()
            ),
        )
    )
    order_date = F.when(
        F.col("order_id").isNotNull() & has_event_name("purchase"), F.col("date_key")
    )
    booking_date = F.coalesce(
        F.when(has_event_name("refund"), F.col("order_day")), "date_key"
    )
    unmatched_refunds = F.when(F.col("order_day").isNull(), F.col("refunds")).otherwise(
        0
    )
    return (
        daily_orders.withColumn(
            "order_day", F.min(order_date).over(Window.partitionBy("order_id"))
        )
        .groupBy(booking_date.alias("booked_on"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("refunds").alias("refunds"),
            F.sum(unmatched_refunds).alias("unmatched_refunds"),
            *(money_sum(name).alias(name) for name in amounts),
            money_sum(F.col("revenue_usd") - F.col("refund_usd")).alias(
                "net_revenue_usd"
            ),
        )
        .withColumnRenamed("booked_on", "date_key")
    )
