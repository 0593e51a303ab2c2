"""Landing, reloading and publishing show the data as it is now; RAW rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from rows import raw_df, raw_row
from playmetrics.plans.warehouse import Published, Warehouse, rebuild_warehouse
from playmetrics.sources.raw import read_raw

DAY = dt.date(2024, 3, 1)
STAMP = 1709294400000000


def _rows(spark, n, player="p", **more):
    return raw_df(spark, [raw_row(event_timestamp=STAMP + i, user_pseudo_id=player, **more) for i in range(n)])


def _shard(df, name="events_20240301"):
    return df.drop("event_date").withColumn("shard_name", F.lit(name))


def _listing(spark, *names):
    return spark.createDataFrame([(n, "d") for n in names], "table_name string, dataset_id string")


def test_new_files_are_seen(spark, tmp_path):
    path = str(tmp_path / "raw")
    _rows(spark, 1).write.parquet(path)
    assert Warehouse(read_raw(spark, path)).core_events.count() == 1
    _rows(spark, 1, "q").write.mode("append").parquet(path)
    assert Warehouse(read_raw(spark, path)).core_events.count() == 2


def test_large_sums_and_odd_numerals(spark):
    def param(key, value):
        kind = dict.fromkeys(("string_value", "int_value", "float_value", "double_value"))
        return {"key": key, "value": kind | value}

    scores = [raw_row(event_name="post_score", event_timestamp=STAMP + i,
                      event_params=[param("score", {"int_value": 9 * 10**18})]) for i in range(2)]
    steps = [raw_row(event_name="use_extra_steps", event_timestamp=STAMP + 9 + i,
                     event_params=[param("value", {"string_value": v})]) for i, v in enumerate(["nan", "3d", "2"])]
    day = Warehouse(raw_df(spark, scores + steps)).daily_kpis.first()
    assert day.average_score == 9e18 and day.total_extra_steps_used == 2
