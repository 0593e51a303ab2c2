"""STAGING layer: flatten the nested RAW record and unnest its two key/value bags.

Each function is a narrow projection of RAW (plus one ``explode`` for the
bags), so all three staging tables come out of a single scan pipeline with
no shuffle.  Duplicates are kept; they are removed in the core layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.columns import event_fingerprint, micros_to_datetime, value_as_text
from playmetrics.schema import (
    STG_EVENT_PARAMS_COLUMNS,
    STG_EVENTS_COLUMNS,
    STG_USER_PROPERTIES_COLUMNS,
)

# Fixed load stamp used when a caller does not pass one.
DEFAULT_LOADED_AT = dt.datetime(2024, 6, 1, 0, 0, 0)


def loaded_at_literal(loaded_at: dt.datetime | None) -> Column:
    """The run's load stamp as a zoneless timestamp literal."""
    value = loaded_at or DEFAULT_LOADED_AT
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _event_context(loaded_at: dt.datetime | None) -> list[Column]:
    return [
        event_fingerprint(
            "user_pseudo_id", "event_timestamp", "event_name", "event_previous_timestamp"
        ).alias("event_id"),
        F.col("event_date"),
        F.col("event_timestamp"),
        micros_to_datetime("event_timestamp").alias("event_datetime"),
        F.col("event_name"),
    ]


def stg_events(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One flat row per RAW row: content id, zoneless datetimes, struct leaves, load stamp."""
    ctx = _event_context(loaded_at)
    cols = ctx + [
        F.col("event_previous_timestamp"),
        micros_to_datetime("event_previous_timestamp").alias("event_previous_datetime"),
        F.col("user_id"),
        F.col("user_pseudo_id"),
        F.col("user_first_touch_timestamp"),
        micros_to_datetime("user_first_touch_timestamp").alias("user_first_touch_datetime"),
        F.col("user_ltv.revenue").alias("user_ltv_revenue"),
        F.col("user_ltv.currency").alias("user_ltv_currency"),
        F.col("device.category").alias("device_category"),
        F.col("device.mobile_brand_name").alias("mobile_brand_name"),
        F.col("device.mobile_model_name").alias("mobile_model_name"),
        F.col("device.mobile_marketing_name").alias("mobile_marketing_name"),
        F.col("device.mobile_os_hardware_model").alias("mobile_os_hardware_model"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.operating_system_version").alias("operating_system_version"),
        F.col("device.vendor_id").alias("vendor_id"),
        F.col("device.advertising_id").alias("advertising_id"),
        F.col("device.language").alias("device_language"),
        F.col("device.is_limited_ad_tracking").alias("is_limited_ad_tracking"),
        F.col("device.time_zone_offset_seconds").alias("time_zone_offset_seconds"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        F.col("app_info.id").alias("app_id"),
        F.col("app_info.version").alias("app_version"),
        F.col("app_info.install_store").alias("install_store"),
        F.col("app_info.firebase_app_id").alias("firebase_app_id"),
        F.col("app_info.install_source").alias("install_source"),
        F.col("traffic_source.name").alias("traffic_campaign"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("stream_id"),
        F.col("platform").alias("event_platform"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    ]
    out = raw.select(*cols)
    assert out.columns == STG_EVENTS_COLUMNS
    return out


def stg_event_params(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per ``event_params`` element; NULL or empty arrays give no row."""
    # The id is computed once per event, before its elements are unnested.
    events = raw.select(*_event_context(loaded_at), "user_pseudo_id", "event_params")
    exploded = events.select("*", F.explode("event_params").alias("p"))
    out = exploded.select(
        "event_id", "event_date", "event_timestamp", "event_datetime", "event_name",
        "user_pseudo_id",
        F.col("p.key").alias("parameter_name"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.float_value").alias("float_value"),
        F.col("p.value.double_value").alias("double_value"),
        value_as_text("p.value").alias("parameter_value"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )
    assert out.columns == STG_EVENT_PARAMS_COLUMNS
    return out


def stg_user_properties(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per ``user_properties`` element, with the time the property was set."""
    # The id is computed once per event, before its elements are unnested.
    events = raw.select(*_event_context(loaded_at), "user_pseudo_id", "user_properties")
    exploded = events.select("*", F.explode("user_properties").alias("p"))
    out = exploded.select(
        "event_id", "event_date", "event_timestamp", "event_datetime", "event_name",
        "user_pseudo_id",
        F.col("p.key").alias("property_name"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.float_value").alias("float_value"),
        F.col("p.value.double_value").alias("double_value"),
        value_as_text("p.value").alias("property_value"),
        F.col("p.value.set_timestamp_micros").alias("set_timestamp_micros"),
        micros_to_datetime("p.value.set_timestamp_micros").alias("property_set_datetime"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )
    assert out.columns == STG_USER_PROPERTIES_COLUMNS
    return out
