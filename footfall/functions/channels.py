"""Marketing channel classification using ordered rules on source, medium and campaign."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Site names without a host prefix or domain suffix: either a lookup table of ``site`` and
# ``category`` of any size, or a small mapping from category to names.
SiteLists = DataFrame | Mapping[str, Collection[str]]

# Well-known public sites, used unless a property provides its own lists.
DEFAULT_SITES: SiteLists = {
    "search": (
        "google bing yahoo baidu duckduckgo ecosia yandex naver ask aol seznam startpage qwant "
        "brave"
    ).split(),
    "social": (
        "facebook instagram twitter t x linkedin lnkd pinterest reddit tiktok snapchat whatsapp "
        "tumblr quora vk weibo wechat"
    ).split(),
    "social_alias": "ig fb".split(),
    "video": "youtube vimeo twitch dailymotion".split(),
    "shopping": "shopify amazon ebay etsy walmart alibaba aliexpress shopping.google".split(),
}

# Allowed host prefixes per site category.
HOST_PREFIXES = {
    "search": (),
    "social": ("www.", "m.", "l.", "lm."),
    "video": ("www.", "m."),
    "shopping": ("www.", "m."),
}

# The source value for direct traffic, and the values that the channel rules match.
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUMS = ("(not set)", "(none)", "")
PAID_MEDIUMS = ("ppc", "retargeting")
DISPLAY_MEDIUMS = ("display", "banner", "expandable", "interstitial", "cpm")
SOCIAL_MEDIUMS = (
    "social",
    "social-network",
    "social-media",
    "sm",
    "social network",
    "social media",
)
REFERRAL_MEDIUMS = ("referral", "app", "link")
EMAIL_SPELLINGS = ("email", "e-mail", "e_mail", "e mail")

# Shopping campaign names: "shop", "eshop" and "windowshopping" match, "workshop" does not.
SHOPPING_CAMPAIGN_PATTERN = "(?<![a-df-z])shop|shopping"

# The model's source, medium and campaign columns.
TRAFFIC_COLUMNS = ("traffic_source", "traffic_medium", "traffic_campaign")


def normalize_traffic(columns: Sequence[str] = TRAFFIC_COLUMNS) -> Column:
    """Return a struct of ``source``, ``medium`` and ``campaign`` normalized for rule matching.

    Values are lowercased and nulls become empty strings. Whitespace is kept and affects matching.
    """
    values = (F.lower(F.coalesce(column, F.lit(""))) for column in columns)
    names = ("source", "medium", "campaign")
    return F.struct(*(value.alias(name) for value, name in zip(values, names)))


def _sites_by_first_label(spark: SparkSession, sites: SiteLists) -> DataFrame:
    """Group sites and their categories by first domain label (the part before the first dot)."""
    if not isinstance(sites, DataFrame):
        sites_json = json.dumps(
            [{"site": s, "category": c} for c, names in sites.items() for s in names]
        )
        parsed = F.from_json(
            F.lit(sites_json), "array<struct<site:string,category:string>>"
        )
        sites = spark.range(1, numPartitions=1).select(F.inline(parsed))
    site = F.lower("site").alias("site")
    return sites.groupBy(F.substring_index(site, ".", 1)).agg(
        F.collect_set(F.struct(site, "category"))
    )


def with_candidate_sites(rows: DataFrame, traffic: str, sites: SiteLists) -> DataFrame:
    """Add the ``sites`` that could match the source to the normalized ``traffic`` struct.

    A site starts at the source's first domain label, or at the second after a prefix. Two
    equi-joins therefore find all candidates for any lookup size, and ``rows`` may be a stream.
    """
    sites_by_label = _sites_by_first_label(rows.sparkSession, sites)
    labels = F.split(F.col(traffic).source, r"\.", 3)
    for index in range(2):
        lookup = sites_by_label.toDF("_label", f"_sites_{index}")
        rows = rows.join(lookup, F.get(labels, index) == F.col("_label"), "left").drop(
            "_label"
        )
    candidates = F.concat(
        F.coalesce("_sites_0", F.array()), F.coalesce("_sites_1", F.array())
    )
    with_sites = F.col(traffic).withField("sites", candidates)
    return rows.withColumn(traffic, with_sites).drop("_sites_0", "_sites_1")


def _source_matches_category(traffic: str, category: str) -> Column:
    """Check that the full source is a ``category`` site, with optional allowed prefix and TLD."""
    source = f"{traffic}.source"
    hosts = ", ".join(
        f"'{prefix}' || listed.site" for prefix in ("", *HOST_PREFIXES[category])
    )
    valid_suffix = rf"substr({source}, length(host) + 1) RLIKE r'^(\.[a-z.]+)?\z'"
    host_matches = (
        f"exists(array({hosts}), host -> startswith({source}, host) AND {valid_suffix})"
    )
    predicate = f"listed.category <=> '{category}' AND {host_matches}"
    return F.expr(f"exists({traffic}.sites, listed -> {predicate})")


def traffic_flags(traffic: str) -> dict[str, Column]:
    """Return paid, search, social, video and shopping flags, which are not mutually exclusive.

    The ``traffic`` struct must include its candidate sites.
    """
    source, medium, campaign = (
        F.col(traffic)[field] for field in ("source", "medium", "campaign")
    )
    alias = F.struct(source.alias("site"), F.lit("social_alias").alias("category"))
    return {
        "is_paid": medium.contains("cp")
        | medium.isin(*PAID_MEDIUMS)
        | medium.startswith("paid"),
        "is_search": _source_matches_category(traffic, "search"),
        "is_social": _source_matches_category(traffic, "social")
        | F.array_contains(f"{traffic}.sites", alias),
        "is_video": _source_matches_category(traffic, "video"),
        "is_shopping": _source_matches_category(traffic, "shopping")
        | campaign.rlike(SHOPPING_CAMPAIGN_PATTERN),
    }


def classify_channel(traffic: str) -> Column:
    """Return the first matching channel for traffic with candidate sites, or ``Unassigned``."""
    source, medium, campaign = (
        F.col(traffic)[field] for field in ("source", "medium", "campaign")
    )
    is_paid, is_search, is_social, is_video, is_shopping = traffic_flags(
        traffic
    ).values()
    is_push = medium.endswith("push") | medium.rlike("mobile|notification")
    rules = {
        "Direct": (source == DIRECT_SOURCE) & medium.isin(*DIRECT_MEDIUMS),
        "Cross-network": campaign.contains("cross-network"),
        "Paid Shopping": is_paid & is_shopping,
        "Paid Search": is_paid & is_search,
        "Paid Social": is_paid & is_social,
        "Paid Video": is_paid & is_video,
        "Display": medium.isin(*DISPLAY_MEDIUMS),
        "Paid Other": is_paid,
        "Organic Shopping": is_shopping,
        "Organic Social": is_social | medium.isin(*SOCIAL_MEDIUMS),
        "Organic Video": is_video | medium.contains("video"),
        "Organic Search": is_search | (medium == "organic"),
        "Referral": medium.isin(*REFERRAL_MEDIUMS),
        "Email": source.isin(*EMAIL_SPELLINGS) | medium.isin(*EMAIL_SPELLINGS),
        "Affiliates": medium == "affiliate",
        "Audio": medium == "audio",
        "SMS": (source == "sms") | (medium == "sms"),
        "Mobile Push Notifications": is_push | (source == "firebase"),
    }
    matches = (F.when(condition, channel) for channel, condition in rules.items())
    return F.coalesce(*matches, F.lit("Unassigned"))


def with_channel(
    rows: DataFrame,
    sites: SiteLists = DEFAULT_SITES,
    name: str = "channel",
    columns: Sequence[str] = TRAFFIC_COLUMNS,
) -> DataFrame:
    """Add a channel column, normalizing the traffic columns once rather than for every rule."""
    normalized = rows.withColumn(name, normalize_traffic(columns))
    return with_candidate_sites(normalized, name, sites).withColumn(
        name, classify_channel(name)
    )
