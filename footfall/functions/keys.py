"""Hashed surrogate keys for joining events to their dimensions."""

from __future__ import annotations

from collections.abc import Iterable

# The attributes that make up each dimension key, in hashing order.
KEY_ATTRIBUTES = {
    "device_key": (
        "device_category",
        "mobile_brand_name",
        "operating_system",
        "browser",
    ),
    "geo_key": ("continent", "country", "region", "city"),
    "traffic_source_key": ("traffic_medium", "traffic_campaign", "traffic_source"),
    "app_info_key": ("app_id", "app_version"),
}


def hash_key_sql(parts: Iterable[str], required: str | None = None) -> str:
    """Build SQL for the MD5 hex digest of ``parts`` joined with ``|``.

    Null parts become empty strings and keep their position, so (null, 'a') and ('a', null) differ.
    The key is null only when the ``required`` expression is null.
    """
    parts_sql = ", ".join(f"coalesce(string({part}), '')" for part in parts)
    digest = f"md5(concat_ws('|', {parts_sql}))"
    return digest if required is None else f"IF({required} IS NULL, NULL, {digest})"
