"""The declared schema of the nested export. Readers never infer it, so new columns are ignored."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_fields(*names: str) -> dict[str, DataType]:
    """Return string fields to unpack into :func:`make_struct`."""
    return dict.fromkeys(names, STRING)


def amount_fields(*names: str) -> dict[str, DataType]:
    """Return the export's two fields for each amount: US dollars, then local currency."""
    return {f"{name}{suffix}": DOUBLE for name in names for suffix in ("_in_usd", "")}


def struct_fields(struct: StructType) -> dict[str, DataType]:
    """Return a struct's fields to unpack into :func:`make_struct`."""
    return {field.name: field.dataType for field in struct}


PARAM_VALUE_SCHEMA = make_struct(
    string_value=STRING, int_value=LONG, float_value=DOUBLE, double_value=DOUBLE
)
PROPERTY_VALUE_SCHEMA = make_struct(
    **struct_fields(PARAM_VALUE_SCHEMA), set_timestamp_micros=LONG
)

PRODUCT_ATTRIBUTES = (
    "item_name",
    "item_brand",
    "item_variant",
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
)

ITEM_SCHEMA = make_struct(
    **string_fields("item_id", *PRODUCT_ATTRIBUTES),
    **amount_fields("price"),
    quantity=LONG,
    **amount_fields("item_revenue", "item_refund"),
    **string_fields("coupon", "affiliation", "location_id"),
    **string_fields("item_list_id", "item_list_name", "item_list_index"),
    **string_fields("promotion_id", "promotion_name", "creative_name", "creative_slot"),
)

DEVICE_SCHEMA = make_struct(
    **string_fields(
        "category", "mobile_brand_name", "mobile_model_name", "mobile_marketing_name"
    ),
    **string_fields(
        "operating_system",
        "operating_system_version",
        "language",
        "is_limited_ad_tracking",
    ),
    web_info=make_struct(**string_fields("browser", "browser_version")),
)

GEO_SCHEMA = make_struct(
    **string_fields("continent", "sub_continent", "country", "region", "city", "metro")
)

ECOMMERCE_SCHEMA = make_struct(
    total_item_quantity=LONG,
    **amount_fields("purchase_revenue", "refund_value", "shipping_value", "tax_value"),
    unique_items=LONG,
    transaction_id=STRING,
)

# A single raw export event. Timestamps are UTC epoch microseconds.
EVENT_SCHEMA = make_struct(
    event_date=STRING,
    event_timestamp=LONG,
    event_name=STRING,
    event_params=ArrayType(make_struct(key=STRING, value=PARAM_VALUE_SCHEMA)),
    event_previous_timestamp=LONG,
    event_value_in_usd=DOUBLE,
    event_bundle_sequence_id=LONG,
    event_server_timestamp_offset=LONG,
    user_id=STRING,
    user_pseudo_id=STRING,
    privacy_info=make_struct(
        **string_fields("analytics_storage", "ads_storage", "uses_transient_token")
    ),
    user_properties=ArrayType(make_struct(key=STRING, value=PROPERTY_VALUE_SCHEMA)),
    user_first_touch_timestamp=LONG,
    user_ltv=make_struct(revenue=DOUBLE, currency=STRING),
    device=DEVICE_SCHEMA,
    geo=GEO_SCHEMA,
    app_info=make_struct(
        **string_fields(
            "id", "version", "install_store", "firebase_app_id", "install_source"
        )
    ),
    traffic_source=make_struct(**string_fields("medium", "name", "source")),
    stream_id=STRING,
    platform=STRING,
    event_dimensions=make_struct(hostname=STRING),
    ecommerce=ECOMMERCE_SCHEMA,
    items=ArrayType(ITEM_SCHEMA),
)

# An event plus the ``yyyyMMdd`` name of its daily shard.
EXPORT_SCHEMA = make_struct(shard=STRING, **struct_fields(EVENT_SCHEMA))

# The streaming export: one JSON event per line, as raw text.
EXPORT_LINE_SCHEMA = make_struct(
    line_id=LONG, shard=STRING, received_at=TIMESTAMP, payload=STRING
)
