"""Sessions, funnels, notifications and revenue on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rows import param, raw_df, raw_row

from playmetrics import jobs
from playmetrics.operators import facts, reports, revenue, sessions
from playmetrics.plans.warehouse import Warehouse

MIDNIGHT = 1709251200000000  # 2024-03-01
DAY = dt.date(2024, 3, 1)


def event(user, hours, name, *params, **other):
    time = MIDNIGHT + int(hours * 3600 * 1_000_000)
    return raw_row(user_pseudo_id=user, event_timestamp=time, event_name=name, event_params=list(params),
                   event_date=DAY + dt.timedelta(hours // 24), **other)


PLAY = [
    event("a", 1, "level_start", param("level", i=1)),
    event("a", 2, "session_start"),
    event("a", 3, "level_complete", param("level", i=1)),
    event("a", 23, "session_start"),
    event("a", 25, "level_start", param("level", i=2)),
    event("a", 26, "level_complete", param("level", i=2)),
    event("a", 27, "user_engagement", param("engagement_time_msec", i=1500)),
    event("b", 1, "level_start", param("level", i=1)),
    event(None, 1, "level_start", param("level", i=1)),
]


def test_sessions_run_past_midnight(spark):
    w = Warehouse(raw_df(spark, PLAY))
    got = {(r.user_pseudo_id, r.session_number): r for r in
           sessions.player_sessions(w.core_events, w.core_event_params).collect()}
    assert set(got) == {("a", 0), ("a", 1), ("a", 2), ("b", 0)}
    last = got["a", 2]
    assert (last.started_at, last.ended_at) == (dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 3, 2, 3))
    assert (last.duration_seconds, last.events, last.engagement_seconds) == (14400.0, 4, 1.5)
    assert (last.level_starts, last.level_completions, last.level_failures) == (1, 1, 0)
    assert (got["b", 0].duration_seconds, got["b", 0].engagement_seconds) == (0.0, 0.0)


def test_funnel_puts_every_starter_in_one_class(spark):
    w = Warehouse(raw_df(spark, PLAY))
    got = {r.content_id: r[3:] for r in
           sessions.content_funnel(w.core_events, w.core_event_params, w.dim_game_content).collect()}
    assert got == {"LEVEL_1": (2, 0, 1, 1, 0.0), "LEVEL_2": (1, 1, 0, 0, 100.0)}


def test_notifications_followed_by_a_session(spark):
    name = param("message_name", s="hello")
    rows = [
        event("a", 20, "notification_receive", name), event("a", 43, "session_start"),
        event("a", 44, "notification_receive", name), event("a", 44, "notification_open", name),
        event("b", 1, "notification_receive", name), event("b", 26, "session_start"),
        event("c", 1, "notification_receive", name), event("c", 1, "session_start"), event("c", 2, "session_start"),
        event(None, 1, "notification_receive", name), event(None, 2, "session_start"),
        event("d", 1, "notification_dismiss"),
    ]
    w = Warehouse(raw_df(spark, rows))
    got = {r[0]: r[1:] for r in sessions.notification_response(w.core_events, w.core_event_params).collect()}
    assert got == {"hello": (5, 1, 0, 3, 1, 2, 20.0, 40.0), None: (0, 0, 1, 0, 0, 0, None, None)}


def test_revenue_by_the_latest_quote(spark):
    day = 24 * 3600 * 1_000_000
    receipts = spark.createDataFrame([
        ("1", "a", "EUR", 1_005_000, MIDNIGHT, None),            # 1.005 at 1.00 is 1.01
        ("2", "a", "EUR", 2_000_000, MIDNIGHT + day, MIDNIGHT + 2 * day),
        ("3", None, "MXN", 5_000_000, MIDNIGHT, MIDNIGHT),       # never quoted
    ], "receipt_id string, user_pseudo_id string, currency string, amount_micros long, "
       "charged_timestamp long, refunded_timestamp long")
    rates = spark.createDataFrame([
        ("q1", dt.date(2024, 2, 28), "EUR", 900_000), ("q3", dt.date(2024, 2, 29), "EUR", 1_000_000),
        ("q2", dt.date(2024, 2, 29), "EUR", 3_000_000), ("q4", dt.date(2024, 3, 2), "EUR", 1_500_000),
    ], "quote_id string, quote_date date, currency string, usd_micros_per_unit long")
    active = spark.createDataFrame([(DAY, 2)], "calendar_date date, daily_active_users long")
    got = {r[0].day: r[1:] for r in revenue.daily_revenue(receipts, rates, active).collect()}
    assert got == {
        1: (2, 1, Decimal("1.01"), Decimal(0), Decimal("1.01"), 1, 0.505),
        2: (1, 0, Decimal(3), Decimal(0), Decimal(3), 1, None),
        3: (0, 0, Decimal(0), Decimal(3), Decimal(-3), 0, None),
    }


def test_days_to_the_first_purchase(spark):
    ad = {"name": None, "medium": "cpc", "source": "ads"}
    rows = [
        event("a", 1, "first_open", traffic_source=ad), event("a", 50, "in_app_purchase"),
        event("a", 80, "in_app_purchase"), event("b", 1, "first_open", traffic_source=ad),
        event("c", 1, "first_open"), event(None, 1, "in_app_purchase"),
    ]
    got = {r[0]: r[1:] for r in revenue.first_purchase_conversion(Warehouse(raw_df(spark, rows)).core_events).collect()}
    assert got == {"ads": ("cpc", 2, 1, 50.0, 2.0, 2.0), None: (None, 1, 0, 0.0, None, None)}


def test_acquisition_value_by_cohort(spark):
    hour = 3600 * 1_000_000
    ad = {"name": None, "medium": "cpc", "source": "ads"}
    rows = [event("a", 1, "first_open", traffic_source=ad), event("b", 2, "first_open", traffic_source=ad),
            event("c", 24 * 20, "x")]
    receipts = spark.createDataFrame(
        [(str(i), who, "USD", 1_000_000 * usd, MIDNIGHT + 24 * day * hour, refunded)
         for i, (who, usd, day, refunded) in enumerate([
             ("a", 3, 6, None), ("a", 5, 7, None), ("b", 9, 1, MIDNIGHT), ("x", 7, 1, None), (None, 7, 1, None)])],
        "receipt_id string, user_pseudo_id string, currency string, amount_micros long, "
        "charged_timestamp long, refunded_timestamp long")
    rates = spark.createDataFrame([("q", dt.date(2024, 1, 1), "USD", 1_000_000)],
                                  "quote_id string, quote_date date, currency string, usd_micros_per_unit long")
    got = sorted(revenue.acquisition_value(Warehouse(raw_df(spark, rows)).core_events, receipts, rates).collect())
    # The first of March 2024 is a Friday; the last event is on the 21st.
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 2, 26), "ads", "cpc", 2, 1, 1.5, None), (dt.date(2024, 3, 18), None, None, 1, 0, None, None)]


def test_rolling_actives_equal_a_count_by_hand(spark):
    active = {"a": [0, 1, 8, 40], "b": [3, 9, 16, 17], "c": [30]}
    rows = [event(u, 24 * d + 1, "x") for u, days in active.items() for d in days]
    w = Warehouse(raw_df(spark, rows))
    for r in reports.rolling_active_users(w.core_events, w.dim_date).collect():
        today = (r.calendar_date - DAY).days
        want = [sum(any(0 <= today - d < n for d in days) for days in active.values()) for n in (1, 7, 28)]
        assert [r.daily_active_users, r.weekly_active_users, r.monthly_active_users] == want


def test_checks_count_the_fact_without_numbering_it(spark, small_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("the fact was numbered")

    monkeypatch.setattr(facts, "surrogate_key", refuse)
    for check in (jobs.fact_duplicates, jobs.fact_missing_keys, jobs.daily_kpis_reconciliation,
                  jobs.gameplay_reconciliation, jobs.end_to_end_reconciliation):
        check(spark, small_dir)
