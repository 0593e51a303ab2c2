"""Builders for hand-made RAW rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from playmetrics.schema import RAW_SCHEMA


def param(key, s=None, i=None, f=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": f,
                                  "double_value": d}}


def raw_row(**overrides):
    row = {
        "event_timestamp": 1709251200000000,
        "event_name": "session_start",
        "event_params": [],
        "event_previous_timestamp": None,
        "user_id": None,
        "user_pseudo_id": "u1",
        "user_properties": None,
        "user_first_touch_timestamp": 1709251200000000,
        "user_ltv": None,
        "device": None,
        "geo": {"continent": "Americas", "country": "United States", "region": None,
                "city": None},
        "app_info": None,
        "traffic_source": None,
        "stream_id": "s",
        "platform": "ANDROID",
        "event_date": dt.date(2024, 3, 1),
    }
    row.update(overrides)
    return row


def raw_df(spark, rows):
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_SCHEMA)
