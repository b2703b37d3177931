"""Cross-device identity resolution. A "user" in reports is only a browser or an app install."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import blank_as_null
from footfall.functions.rows import union_by_name
from footfall.operators.components import connected_components, relabel
from footfall.operators.skew import salted_join
from footfall.sources.folders import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each device to a person: the set of devices transitively linked by shared accounts.

    Each device is represented by its minimum account id. Only devices with multiple accounts add
    edges between accounts, so the connected components graph is far smaller than the sign-in data.
    """
    sign_ins = materialize(
        events.where(F.col("user_key").isNotNull())
        .select("user_key", blank_as_null("user_id").alias("account"))
        .distinct(),
        "sign-ins",
    )
    min_account = F.min("account").alias("group")
    devices = materialize(sign_ins.groupBy("user_key").agg(min_account), "devices")
    signed_in_devices = devices.where(F.col("group").isNotNull())
    account_pairs = salted_join(
        sign_ins.dropna(), signed_in_devices, ["user_key"], ["account"], how="inner"
    )
    linked_accounts = connected_components(
        account_pairs.where(F.col("account") != F.col("group")).select(
            F.col("group").alias("left"), F.col("account").alias("right")
        )
    )
    device_groups = materialize(
        relabel(signed_in_devices, "group", linked_accounts, "user_key"), "members"
    )
    persons = (
        union_by_name(
            [device_groups, linked_accounts.withColumnRenamed("component", "group")]
        )
        .groupBy("group")
        .agg(
            F.min("user_key").alias("person_key"),
            F.count("user_key").alias("devices"),
            F.greatest(F.count("node"), F.lit(1)).alias("accounts"),
        )
    )
    anonymous_devices = devices.where(F.col("group").isNull()).select(
        "user_key",
        F.col("user_key").alias("person_key"),
        F.lit(1).alias("devices"),
        F.lit(0).alias("accounts"),
    )
    identified_devices = salted_join(
        device_groups, persons, ["group"], ["user_key"], how="inner"
    ).drop("group")
    return identified_devices.unionByName(anonymous_devices)
