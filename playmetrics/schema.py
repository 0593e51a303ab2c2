"""Fixed RAW schema of the exported event log and column orders of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_PARAM_VALUE = _struct(
    ("string_value", _S),
    ("int_value", _L),
    ("float_value", T.FloatType()),
    ("double_value", T.DoubleType()),
)

USER_PROPERTY_VALUE = _struct(
    ("string_value", _S),
    ("int_value", _L),
    ("float_value", T.FloatType()),
    ("double_value", T.DoubleType()),
    ("set_timestamp_micros", _L),
)

# The nested event record as exported, one row per event, plus the date
# partition taken from the daily shard the row came in.
RAW_SCHEMA = _struct(
    ("event_timestamp", _L),
    ("event_name", _S),
    ("event_params", T.ArrayType(_struct(("key", _S), ("value", EVENT_PARAM_VALUE)))),
    ("event_previous_timestamp", _L),
    ("user_id", _S),
    ("user_pseudo_id", _S),
    ("user_properties", T.ArrayType(_struct(("key", _S), ("value", USER_PROPERTY_VALUE)))),
    ("user_first_touch_timestamp", _L),
    ("user_ltv", _struct(("revenue", T.DoubleType()), ("currency", _S))),
    (
        "device",
        _struct(
            ("category", _S),
            ("mobile_brand_name", _S),
            ("mobile_model_name", _S),
            ("mobile_marketing_name", _S),
            ("mobile_os_hardware_model", _S),
            ("operating_system", _S),
            ("operating_system_version", _S),
            ("vendor_id", _S),
            ("advertising_id", _S),
            ("language", _S),
            ("is_limited_ad_tracking", _S),
            ("time_zone_offset_seconds", _L),
        ),
    ),
    ("geo", _struct(("continent", _S), ("country", _S), ("region", _S), ("city", _S))),
    (
        "app_info",
        _struct(
            ("id", _S),
            ("version", _S),
            ("install_store", _S),
            ("firebase_app_id", _S),
            ("install_source", _S),
        ),
    ),
    ("traffic_source", _struct(("name", _S), ("medium", _S), ("source", _S))),
    ("stream_id", _S),
    ("platform", _S),
    ("event_date", T.DateType()),
)

# The RAW record as a source shard holds it: the same fields without the
# date partition, which is taken from the shard name when landing.
SHARD_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "event_date"])

STG_EVENTS_COLUMNS = [
    "event_id", "event_date", "event_timestamp", "event_datetime", "event_name",
    "event_previous_timestamp", "event_previous_datetime", "user_id", "user_pseudo_id",
    "user_first_touch_timestamp", "user_first_touch_datetime", "user_ltv_revenue",
    "user_ltv_currency", "device_category", "mobile_brand_name", "mobile_model_name",
    "mobile_marketing_name", "mobile_os_hardware_model", "operating_system",
    "operating_system_version", "vendor_id", "advertising_id", "device_language",
    "is_limited_ad_tracking", "time_zone_offset_seconds", "continent", "country", "region",
    "city", "app_id", "app_version", "install_store", "firebase_app_id", "install_source",
    "traffic_campaign", "traffic_medium", "traffic_source", "stream_id", "event_platform",
    "loaded_at",
]

STG_EVENT_PARAMS_COLUMNS = [
    "event_id", "event_date", "event_timestamp", "event_datetime", "event_name",
    "user_pseudo_id", "parameter_name", "string_value", "int_value", "float_value",
    "double_value", "parameter_value", "loaded_at",
]

STG_USER_PROPERTIES_COLUMNS = [
    "event_id", "event_date", "event_timestamp", "event_datetime", "event_name",
    "user_pseudo_id", "property_name", "string_value", "int_value", "float_value",
    "double_value", "property_value", "set_timestamp_micros", "property_set_datetime",
    "loaded_at",
]
