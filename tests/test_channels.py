"""Tests for channel grouping rules and their precedence."""

from __future__ import annotations

import pytest

from footfall.functions.channels import DEFAULT_SITES, with_channel
from tests.compare import assert_rows_equal

CHANNEL_CASES = [
    ("(direct)", "(none)", None, "Direct"),
    ("google", "cpc", "spring cross-network", "Cross-network"),
    ("amazon.com", "cpc", None, "Paid Shopping"),
    ("google", "cpc", "brand", "Paid Search"),
    ("m.facebook.com", "paid_social", None, "Paid Social"),
    ("youtube.com", "cpv", None, "Paid Video"),
    ("adnet", "cpm", None, "Display"),
    ("adnet", "ppc", None, "Paid Other"),
    ("etsy.com", "referral", None, "Organic Shopping"),
    ("t.co", "referral", None, "Organic Social"),
    ("vimeo.com", "referral", None, "Organic Video"),
    ("bing", "organic", None, "Organic Search"),
    ("blog.example.com", "referral", None, "Referral"),
    ("newsletter", "e-mail", None, "Email"),
    ("partner", "affiliate", None, "Affiliates"),
    ("podcast", "audio", None, "Audio"),
    ("sms", None, None, "SMS"),
    ("crm", "web_push", None, "Mobile Push Notifications"),
    (None, None, None, "Unassigned"),
]
CHANNEL_EDGE_CASES = [
    ("(DIRECT)", None, None, "Direct"),
    ("google", "cpm", None, "Paid Search"),
    ("google", "email", None, "Organic Search"),
    ("www.google.com", "referral", None, "Referral"),
    ("google.com\n", "referral", None, "Referral"),
    ("fb", None, None, "Organic Social"),
    ("fb.com", None, None, "Unassigned"),
    ("newsletter", "email", "eshop", "Organic Shopping"),
    ("newsletter", "email", "workshop", "Email"),
    ("crm", "push\n", None, "Unassigned"),
]


def classify(spark, cases, sites=DEFAULT_SITES):
    schema = "traffic_source string, traffic_medium string, traffic_campaign string, channel string"
    return with_channel(spark.createDataFrame(cases, schema).drop("channel"), sites)


@pytest.mark.parametrize(
    "cases", [CHANNEL_CASES, CHANNEL_EDGE_CASES], ids=["every channel", "traps"]
)
def test_classifies_channels(spark, cases):
    assert_rows_equal(classify(spark, cases), cases)


def test_custom_sites_replace_defaults_and_match_literally(spark):
    custom_sites = spark.createDataFrame(
        [("A.b+(c", "video")] * 2, "site string, category string"
    )
    cases = [
        ("www.a.b+(c.example", None, None, "Organic Video"),
        ("axb+(c", None, None, "Unassigned"),
        ("youtube.com", None, None, "Unassigned"),
        (".example", None, None, "Unassigned"),
    ]
    assert_rows_equal(classify(spark, cases, custom_sites), cases)


def test_handles_large_site_lists_and_prefix_like_site_names(spark):
    generated_sites = spark.range(25_000).selectExpr(
        "'Site' || id AS site", "'video' AS category"
    )
    edge_case_sites = [
        ("m", "social"),
        ("www.x", "search"),
        ("x", "shopping"),
        (None, "video"),
        ("y", None),
    ]
    cases = [
        ("site0", None, None, "Organic Video"),
        ("m.site24999.co.uk", "cpc", None, "Paid Video"),
        ("site25000.com", None, None, "Unassigned"),
        ("l.site7.com", None, None, "Unassigned"),
        ("m.com", None, None, "Organic Social"),
        ("lm.m", None, None, "Organic Social"),
        ("www.x.org", None, None, "Organic Shopping"),
        ("y", None, None, "Unassigned"),
    ]
    custom_sites = generated_sites.union(
        spark.createDataFrame(edge_case_sites, "site string, category string")
    )
    assert_rows_equal(classify(spark, cases, custom_sites), cases)
