"""Checks that report 0 on healthy data must change when a fault is injected."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmetrics import jobs
from playmetrics.operators import quality


def test_duplicate_parameter_row_is_caught(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    params = w.core_event_params
    broken = params.unionByName(params.limit(1))
    assert quality.core_params_duplicates(params).first() == (0, 0)
    assert quality.core_params_duplicates(broken).first() == (1, 1)


def test_missing_event_makes_orphans(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    victim = w.core_event_params.select("event_id").limit(1)
    events = w.core_events.join(victim, "event_id", "left_anti")
    assert quality.core_params_orphans(w.core_event_params, w.core_events).first()[0] == 0
    assert quality.core_params_orphans(w.core_event_params, events).first()[0] > 0


def test_removed_calendar_days_are_caught(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    days = sorted(r.calendar_date for r in w.dim_date.select("calendar_date").collect())
    broken = w.dim_date.where(~F.col("calendar_date").isin(days[10], days[11]))
    assert quality.calendar_gaps(broken).first()[0] == 1
    assert quality.unmatched_event_dates(w.core_events, broken).first()[0] == 2


def test_repeated_fact_row_is_caught(spark, small_dir):
    w = jobs.warehouse(spark, small_dir)
    fact = w.fact_events
    row = fact.where((F.col("event_name") == "level_start") & F.col("game_content_key").isNotNull())
    broken = fact.unionByName(row.limit(1))
    grain = quality.fact_grain(w.core_events, broken).first()
    assert grain.fact_event_rows == grain.core_event_rows + 1
    assert quality.fact_duplicates(broken).count() == 1
    rec = quality.gameplay_reconciliation(broken, w.gameplay_performance).collect()
    assert any(r.mart_starts != r.fact_starts for r in rec)
