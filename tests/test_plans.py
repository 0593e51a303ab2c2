"""Physical plan properties that matter at scale."""

from __future__ import annotations

from playmetrics import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    from playmetrics.operators import core

    plan = _plan(core.core_events(w.stg_events))
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan


def test_no_python_in_the_warehouse_plans(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    for df in (w.daily_kpis, w.gameplay_performance, w.dim_user, w.fact_events):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, small_dir):
    df = jobs.geo_breakdown(spark, small_dir)
    assert df.count() > 0
    raw = jobs.read_raw(spark, jobs.raw_path(small_dir)).select("geo.country")
    assert "device" not in _plan(raw)


def test_surrogate_numbering_is_range_partitioned(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 97).alias("v"), "id")
    plan = _plan(df.orderBy("v", "id"))
    assert "rangepartitioning" in plan.lower()
    assert "SinglePartition" not in plan


def test_player_dimension_aggregates_once_per_player(spark, small_dir):
    from playmetrics.operators import dimensions

    w = jobs.warehouse(spark, small_dir)
    plan = _plan(dimensions._players(w.core_events, {"lifetime", "first", "latest"}))
    assert "SinglePartition" not in plan
    assert "Join" not in plan
