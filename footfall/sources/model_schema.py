"""Schemas of the star model's fact and dimension tables."""

from __future__ import annotations

from footfall.functions.keys import KEY_ATTRIBUTES
from footfall.functions.params import STANDARD_PARAMS
from footfall.sources.schema import (
    BOOLEAN,
    DATE,
    DOUBLE,
    ECOMMERCE_SCHEMA,
    GEO_SCHEMA,
    ITEM_SCHEMA,
    LONG,
    PARAM_VALUE_SCHEMA,
    PRODUCT_ATTRIBUTES,
    STRING,
    TIMESTAMP,
    struct_fields,
    make_struct,
    string_fields,
)

# Attributes of the four hash-keyed dimensions, mapped to their field paths in the nested export.
DEVICE_ATTRIBUTES = {
    "device_category": "device.category",
    "mobile_brand_name": "device.mobile_brand_name",
    "mobile_model_name": "device.mobile_model_name",
    "mobile_marketing_name": "device.mobile_marketing_name",
    "operating_system": "device.operating_system",
    "operating_system_version": "device.operating_system_version",
    "language": "device.language",
    "is_limited_ad_tracking": "device.is_limited_ad_tracking",
    "browser": "device.web_info.browser",
    "browser_version": "device.web_info.browser_version",
}
GEO_ATTRIBUTES = {name: f"geo.{name}" for name in GEO_SCHEMA.names}
APP_ATTRIBUTES = {
    "app_id": "app_info.id",
    "app_version": "app_info.version",
    "install_store": "app_info.install_store",
    "firebase_app_id": "app_info.firebase_app_id",
    "install_source": "app_info.install_source",
}
TRAFFIC_ATTRIBUTES = {
    "traffic_medium": "traffic_source.medium",
    "traffic_campaign": "traffic_source.name",
    "traffic_source": "traffic_source.source",
}

FACT_EVENTS_SCHEMA = make_struct(
    event_id=STRING,
    date_key=DATE,
    event_timestamp=LONG,
    event_name=STRING,
    event_previous_timestamp=LONG,
    event_value_in_usd=DOUBLE,
    event_bundle_sequence_id=LONG,
    event_server_timestamp_offset=LONG,
    user_id=STRING,
    user_key=STRING,
    user_first_touch_timestamp=LONG,
    user_ltv_revenue=DOUBLE,
    user_ltv_currency=STRING,
    **string_fields("analytics_storage", "ads_storage", "uses_transient_token"),
    **string_fields(*KEY_ATTRIBUTES),
    **string_fields(
        *DEVICE_ATTRIBUTES, *GEO_ATTRIBUTES, *APP_ATTRIBUTES, *TRAFFIC_ATTRIBUTES
    ),
    **string_fields("stream_id", "platform", "hostname"),
    **struct_fields(ECOMMERCE_SCHEMA),
    **{
        name: PARAM_VALUE_SCHEMA[param.slot].dataType
        for name, param in STANDARD_PARAMS.items()
    },
)

FACT_EVENT_ITEMS_SCHEMA = make_struct(
    event_id=STRING, date_key=DATE, event_timestamp=LONG, **struct_fields(ITEM_SCHEMA)
)

FACT_SESSIONS_SCHEMA = make_struct(
    user_key=STRING,
    session_id=LONG,
    date_key=DATE,
    session_start_ts=LONG,
    session_end_ts=LONG,
    session_duration_seconds=LONG,
    event_count=LONG,
    has_purchase=BOOLEAN,
    session_revenue_usd=DOUBLE,
    is_engaged=BOOLEAN,
    **string_fields("entrance_page", "device_key", "geo_key", "traffic_source_key"),
)

DIM_DEVICE_SCHEMA = make_struct(**string_fields("device_key", *DEVICE_ATTRIBUTES))
DIM_GEO_SCHEMA = make_struct(**string_fields("geo_key", *GEO_ATTRIBUTES))
DIM_APP_INFO_SCHEMA = make_struct(**string_fields("app_info_key", *APP_ATTRIBUTES))
DIM_ITEM_SCHEMA = make_struct(**string_fields("item_key", *PRODUCT_ATTRIBUTES))

CHANNEL_COLUMN = "first_user_default_channel_group"
DIM_TRAFFIC_SOURCE_SCHEMA = make_struct(
    **string_fields("traffic_source_key", *TRAFFIC_ATTRIBUTES, CHANNEL_COLUMN)
)

DIM_USER_SCHEMA = make_struct(
    user_key=STRING,
    user_id=STRING,
    first_touch_timestamp=TIMESTAMP,
    first_seen_date=DATE,
    last_seen_date=DATE,
    user_ltv_revenue=DOUBLE,
    user_ltv_currency=STRING,
)

DIM_DATE_SCHEMA = make_struct(
    date_key=DATE,
    year=LONG,
    quarter=LONG,
    month=LONG,
    month_name=STRING,
    day=LONG,
    day_name=STRING,
    is_weekend=BOOLEAN,
)
