"""Hand-computed answers for the semantic traps of the warehouse build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rows import param, raw_df, raw_row

from playmetrics.operators import core, dimensions, facts, gameplay, kpis, quality, staging
from playmetrics.plans.warehouse import Warehouse


def test_event_fingerprint_and_zoneless_datetime(spark):
    raw = raw_df(spark, [raw_row(user_pseudo_id="u1", event_timestamp=1528761600000001,
                                 event_name="level_start")])
    row = staging.stg_events(raw).first()
    assert row.event_datetime == dt.datetime(2018, 6, 12, 0, 0, 0, 1)
    fixed = raw_df(spark, [raw_row(user_pseudo_id="u1", event_timestamp=1528761600000000,
                                   event_name="level_start")])
    assert staging.stg_events(fixed).first().event_id == "a1481110d26ffb7d02a3988e9e12f75a"


def test_value_text_and_empty_bags(spark):
    raw = raw_df(spark, [
        raw_row(event_params=[param("a", s="a", i=1), param("b"), param("c", d=3.0),
                              param("d", f=2.5)]),
        raw_row(event_timestamp=2, event_params=None),
        raw_row(event_timestamp=3, event_params=[]),
    ])
    params = {r.parameter_name: r.parameter_value for r in staging.stg_event_params(raw).collect()}
    assert params == {"a": "a", "b": None, "c": "3", "d": "2.5"}
    audit = quality.stg_params_slot_audit(staging.stg_event_params(raw)).first()
    assert (audit.parameters_without_value, audit.parameters_with_multiple_typed_values) == (1, 1)
    assert staging.stg_events(raw).count() == 3


def test_null_timestamps_collapse_and_lose_children(spark):
    raw = raw_df(spark, [
        raw_row(event_timestamp=None, event_name="a", event_params=[param("level", i=1)]),
        raw_row(event_timestamp=None, event_name="b", event_params=[param("level", i=2)]),
    ])
    w = Warehouse(raw)
    assert w.core_events.count() == 1
    assert w.core_events.first().event_id is None
    assert w.core_event_params.count() == 0


def test_copies_across_dates_and_country_survivor(spark):
    copies = [
        raw_row(geo={"continent": "x", "country": "United States", "region": None, "city": None}),
        raw_row(geo={"continent": "x", "country": "Argentina", "region": None, "city": None},
                event_date=dt.date(2024, 3, 2)),
        raw_row(geo={"continent": "x", "country": None, "region": None, "city": None}),
    ]
    survivor = Warehouse(raw_df(spark, copies)).core_events.collect()
    assert len(survivor) == 1
    assert survivor[0].country == "Argentina"
    assert survivor[0].event_date == dt.date(2024, 3, 2)


def test_children_union_across_copies(spark):
    raw = raw_df(spark, [
        raw_row(event_name="post_score", event_params=[param("level", i=1)]),
        raw_row(event_name="post_score", event_params=[param("score", i=50)],
                event_date=dt.date(2024, 3, 2)),
    ])
    w = Warehouse(raw)
    pivot = facts.pivot_params(w.core_event_params).first()
    assert (pivot.level_number, pivot.score) == (1, 50)


def test_level_text_conversions(spark):
    levels = [param("level", d=3.0), param("level", s="3.7"), param("level", s="abc"),
              param("level", s="99999999999"), param("level", s=" 12 "), param("level", s="07")]
    raw = raw_df(spark, [
        raw_row(event_timestamp=i + 1, event_name="level_start", event_params=[p])
        for i, p in enumerate(levels)
    ])
    w = Warehouse(raw)
    pivot = sorted(
        (r.level_number for r in facts.pivot_params(w.core_event_params).collect()),
        key=lambda v: (v is None, v),
    )
    assert pivot == [3, 7, 12, None, None, None]
    content = {r.content_id for r in w.dim_game_content.collect()}
    assert content == {"LEVEL_3", "LEVEL_12", "LEVEL_07"}
    keys = w.fact_dimension_keys.join(w.core_events, "event_id").where(
        F.col("event_timestamp") == 6
    ).first()
    assert keys.game_content_key is None


def test_calendar_attributes_and_full_range(spark):
    raw = raw_df(spark, [raw_row(event_date=dt.date(2024, 1, 1)),
                         raw_row(event_timestamp=9, event_date=dt.date(2024, 1, 7))])
    cal = {r.calendar_date: r for r in Warehouse(raw).dim_date.collect()}
    assert len(cal) == 7
    sunday = cal[dt.date(2024, 1, 7)]
    assert (sunday.day_of_week_number, sunday.is_weekend, sunday.week_start_date,
            sunday.day_name, sunday.month_name, sunday.date_key) == (
        0, True, dt.date(2024, 1, 1), "Sunday", "January", 20240107)
    edge = dimensions.calendar_attributes(
        spark.createDataFrame([(dt.date(2018, 12, 31),)], "calendar_date date")
    ).first()
    assert (edge.week_of_year, edge.calendar_year, edge.quarter_name) == (1, 2018, "Q4")


def test_quickplay_pattern_is_a_like(spark):
    names = spark.createDataFrame([("xquickplay",), ("quickplay",)], "event_name string")
    got = {r.event_name: (r.game_mode, r.event_group)
           for r in dimensions.classify_events(names).collect()}
    assert got == {"xquickplay": ("Quickplay", "Other"), "quickplay": ("Not applicable", "Other")}


def test_first_touch_keeps_whole_first_row(spark):
    raw = raw_df(spark, [
        raw_row(event_timestamp=1, user_id=None),
        raw_row(event_timestamp=2, user_id="signed-in"),
        raw_row(event_timestamp=None, event_name="late", user_id="x",
                geo={"continent": "Z", "country": "ZZ", "region": None, "city": None}),
    ])
    user = Warehouse(raw).dim_user.first()
    assert user.user_id is None
    assert user.country == "ZZ"  # a NULL event time counts as latest


def test_purchase_validation_flags(spark):
    values = ["YES", "f", "y", " true", "yes "]
    raw = raw_df(spark, [
        raw_row(event_timestamp=i + 1, event_name="in_app_purchase",
                event_params=[param("validated", s=v)])
        for i, v in enumerate(values)
    ])
    w = Warehouse(raw)
    got = {r.event_timestamp: r.is_purchase_validated
           for r in w.enriched_events.select("event_timestamp", "is_purchase_validated").collect()}
    assert got == {1: True, 2: False, 3: None, 4: None, 5: None}


def test_ratios_exceed_100_and_null_on_zero(spark):
    raw = raw_df(spark, [
        raw_row(event_timestamp=1, event_name="level_start"),
        raw_row(event_timestamp=2, event_name="level_complete"),
        raw_row(event_timestamp=3, event_name="level_complete"),
        raw_row(event_timestamp=4, event_name="level_complete", event_date=dt.date(2024, 3, 2)),
    ])
    w = Warehouse(raw)
    daily = {r.calendar_date: r.progressive_completion_event_ratio_pct
             for r in kpis.daily_family(w.enriched_events, w.dim_date, "progressive").collect()}
    assert daily == {dt.date(2024, 3, 1): 200.0, dt.date(2024, 3, 2): None}


def test_cross_mode_events_never_reach_content(spark):
    lvl = [param("level", i=1)]
    raw = raw_df(spark, [
        raw_row(event_timestamp=1, event_name="level_start", event_params=lvl),
        raw_row(event_timestamp=2, event_name="use_extra_steps",
                event_params=lvl + [param("value", i=3)]),
        raw_row(event_timestamp=3, event_name="post_score", event_params=lvl + [param("score", i=9)]),
    ])
    w = Warehouse(raw)
    perf = gameplay.gameplay_performance(w.core_events, w.core_event_params,
                                         w.dim_game_content).first()
    assert (perf.total_gameplay_events, perf.extra_step_events, perf.scores_posted) == (1, 0, 0)
    day = w.daily_kpis.first()
    assert (day.extra_step_events, day.scores_posted, day.total_extra_steps_used) == (1, 1, 3.0)


def test_engagement_only_from_engagement_events(spark):
    raw = raw_df(spark, [
        raw_row(event_timestamp=1, event_name="user_engagement",
                event_params=[param("engagement_time_msec", i=1500)]),
        raw_row(event_timestamp=2, event_name="screen_view",
                event_params=[param("engagement_time_msec", i=9000)]),
    ])
    assert Warehouse(raw).daily_kpis.first().total_engagement_seconds == 1.5


def test_surrogate_keys_equal_global_row_number(spark):
    from pyspark.sql import Window

    from playmetrics.operators.keys import surrogate_key

    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") * 7919 % 5000).alias("v"), F.when(F.col("id") % 97 == 0, None)
        .otherwise(F.col("id") % 50).alias("g"))
    order = [F.col("g").asc_nulls_last(), F.col("v").asc()]
    keyed = surrogate_key(df, order, "k")
    expected = df.withColumn("k2", F.row_number().over(Window.orderBy(*order)))
    joined = keyed.join(expected, ["g", "v"], "inner") if False else keyed.join(
        expected, keyed["v"] == expected["v"])
    assert joined.where(F.col("k") != F.col("k2")).count() == 0
    assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 5000, 5000)


def test_dedup_is_idempotent(spark, small_dir):
    from playmetrics import jobs

    once = jobs.core_events(spark, small_dir)
    twice = core.core_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
