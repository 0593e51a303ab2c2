"""Dashboard queries over the trusted events and the marts.

Breakdowns group the trusted events by the attributes recorded on each event
(not a player's latest).  Player counts are exact distinct counts; Spark
plans them as a two-level aggregation on (group, player), so a player with a
large share of the rows is folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import columns as C


def _events_and_players(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("players"),
    )


def headline_totals(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar days, active days, players, events and sessions over all trusted events.

    Rows are folded to (date, player) with partial aggregation first, so the
    two distinct counts run over the folded pairs, not over every event.
    """
    folded = events.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("event_name") == "session_start") & F.col("event_id").isNotNull())
        .alias("s"),
    )
    totals = folded.agg(
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("user_pseudo_id").alias("players"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("sessions"),
    )
    days = dim_date.agg(F.count(F.lit(1)).alias("calendar_days"))
    return days.crossJoin(totals).select(
        "calendar_days", "active_days", "players", "events", "sessions"
    )


def player_activity_trend(daily_kpis: DataFrame) -> DataFrame:
    """Active players, new players, sessions and events per calendar day, in date order."""
    return daily_kpis.select(
        "calendar_date", "daily_active_users", "new_users", "sessions", "total_events"
    ).orderBy("calendar_date")


def activity_by_category(events: DataFrame) -> DataFrame:
    """Events and distinct players per event group (NULL group for a NULL name)."""
    grouped = events.select(C.event_group("event_name").alias("event_group"), "user_pseudo_id")
    return _events_and_players(grouped, ["event_group"])


REPORT_COLUMNS = [
    "game_mode", "content_id", "content_name", "content_sort_order", "starts", "completions",
    "failures", "retries", "resets", "unique_players", "completion_event_ratio_pct",
    "failure_event_ratio_pct", "retries_per_completion",
]


def content_report(gameplay_performance: DataFrame) -> DataFrame:
    """Level and board report in mode and content order."""
    return gameplay_performance.select(*REPORT_COLUMNS).orderBy(
        "game_mode", "content_sort_order", "content_id"
    )


def device_breakdown(events: DataFrame) -> DataFrame:
    """Events and players per platform, device category and operating system."""
    return _events_and_players(events, ["event_platform", "device_category", "operating_system"])


def geo_breakdown(events: DataFrame) -> DataFrame:
    """Events and players per continent and country, as recorded on each event."""
    return _events_and_players(events, ["continent", "country"])


def rolling_active_users(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: distinct players active that day, in the last 7 and last 28 days.

    A player counts as active for a window's length after each active day.
    Only the days on which such a stretch begins or ends are counted, and
    their running difference over the calendar is the number of players, so a
    player's day is never copied.  Stickiness is daily over 28-day actives.
    """
    pairs = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "event_date")
        .distinct()
    )
    by_date = Window.partitionBy("user_pseudo_id").orderBy("event_date")
    since = F.datediff("event_date", F.lag("event_date").over(by_date))
    until = F.datediff(F.lead("event_date").over(by_date), "event_date")
    windows = {"daily_active_users": 1, "weekly_active_users": 7, "monthly_active_users": 28}
    edges = pairs.select("event_date", since.alias("since"), until.alias("until")).groupBy("event_date").agg(*[
        F.count_if(F.coalesce(F.col(gap) >= days, F.lit(True))).alias(f"{gap}_{days}")
        for days in windows.values() for gap in ("since", "until")
    ])
    # From here on there is one row per day and edge.
    changes = edges.select(F.explode(F.array(*[
        F.struct(F.date_add("event_date", shift).alias("calendar_date"),
                 *[(sign * F.col(f"{gap}_{days}") if c == name else F.lit(0).cast("bigint")).alias(c) for c in windows])
        for name, days in windows.items() for gap, shift, sign in (("since", 0, 1), ("until", days, -1))
    ])).alias("change")).select("change.*").groupBy("calendar_date").agg(*[F.sum(c).alias(c) for c in windows])
    so_far = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    return dim_date.select("calendar_date").join(changes, "calendar_date", "left").select(
        "calendar_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in windows]
    ).withColumn("stickiness_pct", C.safe_ratio("daily_active_users", "monthly_active_users", 100.0))
