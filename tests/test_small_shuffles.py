"""Rows that need no comparison stay where they are, and finished writes leave no shuffle files."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from rows import param, raw_df, raw_row

from playmetrics.operators import core, facts, quality
from playmetrics.plans import warehouse as W
from playmetrics.plans.releases import Build
from playmetrics.session import materialize, scratch_path


def test_only_repeated_keys_are_moved(spark):
    rows = spark.range(0, 700, numPartitions=7).select(
        F.when(F.col("id") % 100 == 3, "copied").when(F.col("id") % 100 > 4, F.col("id").cast("string")).alias("key"),
        F.lit("x").alias("name"), (-F.col("id")).alias("value"))
    found = core.keep_first(rows, ["key", "name"], ["value"]).select("*", F.spark_partition_id().alias("at")).collect()
    kept = {r.key: (r.value, r.at) for r in found}
    assert len(found) == len(kept) == 7 * 95 + 2
    assert kept["copied"][0] == -603 and kept[None][0] == -604
    # A few keys share a bit with a repeated one.
    moved = [key for key, (value, at) in kept.items() if at != -value // 100]
    assert len(moved) < 70


def test_children_of_missing_events_are_dropped(spark):
    row = "event_id string, parameter_name string, loaded_at int, parameter_value string"
    params = spark.createDataFrame(
        [("a", "x", 1, "2"), ("a", "x", 1, "1"), ("a", None, 1, "3"), ("b", "x", 1, "4"), (None, "x", 1, "5")], row)
    events = spark.createDataFrame([("a",), (None,)], "event_id string")
    kept = core.core_event_params(params, events).collect()
    assert {tuple(r) for r in kept} == {("a", "x", 1, "1"), ("a", None, 1, "3")} and len(kept) == 2


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    days = spark.range(0, 1000, numPartitions=4).select(
        F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 3).cast("int")).alias("event_date"),
        F.col("id").cast("string").alias("event_name"))
    build, before = Build(spark, scratch_path(spark, "warehouse")), shuffle_files(spark)
    written = build.write("core_events", days)
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert written.count() == 1000


def test_a_stored_result_leaves_no_shuffle_files(spark):
    counts = spark.range(0, 1000, numPartitions=4).groupBy((F.col("id") % 7).alias("n")).count()
    before = shuffle_files(spark)
    stored = materialize(counts)
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert stored.count() == counts.count() == 7


def test_repeated_keys_and_orphans_are_counted_with_nulls(spark):
    rows = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", "x"), ("a", "x"), ("a", "x"), (None, None), (None, None), ("b", "x")],
        "event_id string, parameter_name string")
    assert quality.core_params_duplicates(rows).collect() == [(2, 3)]
    assert quality.core_params_duplicates(rows.where("event_id = 'b'")).collect() == [(0, 0)]
    events = spark.createDataFrame([("a",), (None,)], "event_id string")
    assert quality.core_params_orphans(rows, events).collect() == [(4,)]
    assert quality.core_params_orphans(rows.where("event_id = 'a'"), events).collect() == [(0,)]


def test_marts_read_parameters_once(spark, monkeypatch):
    rows = [raw_row(event_timestamp=1709251200000000 + n, event_params=[param("level", i=n)]) for n in range(3)]
    build = Build(spark, scratch_path(spark, "warehouse"))
    W.build_staging(build, raw_df(spark, rows))
    W.build_core(build)
    read, plain = [], facts.pivot_params
    monkeypatch.setattr(facts, "pivot_params", lambda *args: read.append(args) or plain(*args))
    W.build_marts(build)
    assert len(read) == 1


def test_tables_that_lie_together_are_not_dealt_out_again(spark, monkeypatch):
    days = [dt.date(2024, 3, 1 + n % 3) for n in range(300)]
    rows = [raw_row(event_timestamp=1709251200000000 + n, event_date=day, event_params=[param("level", i=n)],
                    user_properties=[param("theme", s="x")])
            for n, day in enumerate(days)]
    build = Build(spark, scratch_path(spark, "warehouse"))
    W.build_staging(build, raw_df(spark, rows + rows[:2]))
    dealt, plain = {}, type(build.read("stg_events")).repartitionByRange

    def counted(df, *columns):
        dealt[columns] = max(dealt.get(columns, 0), df.count())
        return plain(df, *columns)

    monkeypatch.setattr(type(build.read("stg_events")), "repartitionByRange", counted)
    W.build_core(build)
    assert set(dealt) == {("event_date", "event_name"), ("event_date", "parameter_name"),
                          ("event_date", "property_name")}
    # The two repeated events, and a few that share a bit with them.
    assert all(2 <= n < 30 for n in dealt.values())
    dealt.clear()
    W.build_marts(build)
    assert set(dealt) == {("user_pseudo_id",)}
    for name in ("core_events", "core_event_params", "core_user_properties", "fact_events"):
        table = build.read(name)
        assert table.count() == 300
        assert table.groupBy("event_date").count().where("count = 100").count() == 3


def test_raw_rows_are_moved_by_date_only_where_dates_are_mixed(spark, monkeypatch):
    day = F.date_add(F.lit("2024-03-01").cast("date"), F.col("n").cast("int"))
    rows = spark.range(0, 400, numPartitions=4).withColumn("event_timestamp", F.col("id"))
    sorted_days = rows.withColumn("n", F.floor(F.col("id") / 100)).withColumn("event_date", day)
    mixed_days = rows.withColumn("n", F.col("id") % 100).withColumn("event_date", day)
    monkeypatch.setattr(W, "EVENTS_PER_FILE", 50)
    assert W.by_date(sorted_days) is sorted_days
    moved = W.by_date(mixed_days)
    assert moved.count() == 400
    assert moved.select("event_date", F.spark_partition_id()).distinct().count() < 120


def test_staging_moves_events_before_they_are_unnested(spark, monkeypatch):
    rows = [raw_row(event_timestamp=1709251200000000 + n, event_date=dt.date(2024, 3, 1 + n % 3),
                    event_params=[param(f"p{k}", i=k) for k in range(5)]) for n in range(30)]
    dealt, plain = [], type(spark.range(1)).repartitionByRange

    def counted(df, *columns):
        dealt.append(df.count())
        return plain(df, *columns)

    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", counted)
    build = Build(spark, scratch_path(spark, "warehouse"))
    W.build_staging(build, raw_df(spark, rows))
    assert dealt == [30]
    assert build.read("stg_event_params").count() == 150
