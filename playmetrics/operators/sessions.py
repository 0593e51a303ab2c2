"""Play sessions and what players do within them.

A session starts at each ``session_start`` event of a player and holds the
player's events up to the next one; events before the first are session 0.
Events are numbered within one player's day first, and days are then chained
by their number of starts, so a device that sends a large share of all events
is spread over its days instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics import rules
from playmetrics.functions import columns as C
from playmetrics.operators.facts import content_keys, pivot_params
from playmetrics.session import materialize

SESSION_START = "session_start"


def sessions_in_day(events: DataFrame) -> DataFrame:
    """Events with player and time, their ``day`` and ``session_in_day``, the day's starts so far."""
    timed = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull())
    so_far = Window.partitionBy("user_pseudo_id", "day").orderBy("event_timestamp", "event_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return timed.withColumn("day", C.micros_to_datetime("event_timestamp").cast("date")).withColumn(
        "session_in_day", F.count(F.when(F.col("event_name") == SESSION_START, 1)).over(so_far))


def number_sessions(parts: DataFrame) -> DataFrame:
    """Turn ``day`` and ``session_in_day`` of grouped events into each player's ``session_number``."""
    parts = materialize(parts)
    earlier = Window.partitionBy("user_pseudo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy("user_pseudo_id", "day").agg(F.max("session_in_day").alias("starts"))
    days = days.select("user_pseudo_id", "day", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("_earlier"))
    return parts.join(days, ["user_pseudo_id", "day"]).withColumn(
        "session_number", F.col("_earlier") + F.col("session_in_day")).drop("_earlier", "day", "session_in_day")


def player_sessions(events: DataFrame, params: DataFrame) -> DataFrame:
    """One row per session: start, end, length, events, level outcomes and engagement time."""
    engagement = pivot_params(params).select("event_id", "engagement_time_msec")
    rows = events.select("event_id", "event_name", "user_pseudo_id", "event_timestamp").join(engagement, "event_id", "left")
    name = F.col("event_name")
    outcomes = {"level_starts": "Start", "level_completions": "Complete", "level_failures": "Fail"}
    parts = sessions_in_day(rows).groupBy("user_pseudo_id", "day", "session_in_day").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(C.level_action(name) == action).alias(c) for c, action in outcomes.items()],
        F.sum(F.when(name == "user_engagement", F.col("engagement_time_msec")).cast("decimal(19,0)")).alias("msec"),
    )
    sessions = number_sessions(parts).groupBy("user_pseudo_id", "session_number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("events", *outcomes, "msec")])
    return sessions.select(
        "user_pseudo_id", "session_number",
        C.micros_to_datetime("first").alias("started_at"), C.micros_to_datetime("last").alias("ended_at"),
        ((F.col("last") - F.col("first")) / 1e6).alias("duration_seconds"),
        "events", *outcomes,
        (F.coalesce("msec", F.lit(0)).cast("double") / 1000).alias("engagement_seconds"),
    )


def release_health(events: DataFrame, params: DataFrame) -> DataFrame:
    """Per platform and app version: sessions and players, and the shares of them without a crash.

    A crash is an ``app_exception`` marked as fatal.  A session belongs to the
    version of its first event.
    """
    fatal = params.where(
        (F.col("parameter_name") == "fatal") & F.lower("parameter_value").isin(rules.VALIDATED_TRUE)
    ).select("event_id", F.lit(1).alias("fatal"))
    rows = events.select("event_id", "event_name", "user_pseudo_id", "event_timestamp", "event_platform", "app_version")
    crash = F.when(F.col("event_name") == "app_exception", F.col("fatal"))
    first = F.min(F.struct("event_timestamp", "event_id", "event_platform", "app_version")).alias("first")
    parts = sessions_in_day(rows.join(fatal, "event_id", "left")).groupBy("user_pseudo_id", "day", "session_in_day").agg(
        first, F.count(crash).alias("crashes"))
    sessions = number_sessions(parts).groupBy("user_pseudo_id", "session_number").agg(
        F.min("first").alias("first"), F.sum("crashes").alias("crashes"))
    release = ["event_platform", "app_version"]
    players = sessions.select("user_pseudo_id", *[F.col(f"first.{c}") for c in release], "crashes").groupBy(
        *release, "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("crashes").alias("crashes"),
        F.count_if(F.col("crashes") == 0).alias("sound_sessions"))
    return players.groupBy(*release).agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("players"), F.sum("crashes").alias("crashes"),
        F.count_if(F.col("crashes") == 0).alias("sound_players"), F.sum("sound_sessions").alias("sound_sessions"),
    ).select(
        *release, "sessions", "players", "crashes",
        C.safe_ratio("sound_players", "players", 100.0).alias("crash_free_players_pct"),
        C.safe_ratio("sound_sessions", "sessions", 100.0).alias("crash_free_sessions_pct"))


def content_funnel(events: DataFrame, params: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Per level or board: who started it and completed it in that session, came back to it, or gave up.

    Every player who started the content counts once, by the best of the three.
    """
    action = C.level_action(F.col("event_name"))
    at = F.struct("event_timestamp", "event_id")
    used = events.where((F.col("event_name") == SESSION_START) | action.isNotNull())
    parts = sessions_in_day(content_keys(used, params, dim_content, "user_pseudo_id", "event_timestamp")).groupBy(
        "user_pseudo_id", "day", "session_in_day", "game_content_key"
    ).agg(
        F.min(F.when(action == "Start", at)).alias("first_start"),
        F.max(F.when(action == "Complete", at)).alias("last_completion"),
        F.max(F.when(action.isin("Start", "Retry", "Reset", "Complete"), at)).alias("last_play"),
    )
    bounds = [F.min("first_start").alias("first_start"), F.max("last_play").alias("last_play")]
    played = number_sessions(parts).where("game_content_key is not null").groupBy(
        "user_pseudo_id", "game_content_key", "session_number"
    ).agg(*bounds, F.max("last_completion").alias("last_completion"))
    players = played.groupBy("user_pseudo_id", "game_content_key").agg(
        *bounds, F.coalesce(F.max(F.expr("last_completion > first_start")), F.lit(False)).alias("completed"),
    ).where("first_start is not null")
    counts = players.groupBy("game_content_key").agg(
        F.count(F.lit(1)).alias("started_players"),
        F.count_if("completed").alias("completed_players"),
        F.count_if(F.expr("not completed and last_play > first_start")).alias("retried_players"),
        F.count_if(F.expr("not completed and last_play = first_start")).alias("abandoned_players"),
    )
    kinds = ["started_players", "completed_players", "retried_players", "abandoned_players"]
    return dim_content.select("game_mode", "content_id", "game_content_key").join(
        counts, "game_content_key", "left"
    ).fillna(0, subset=kinds).select(
        "game_mode", "content_id", "game_content_key", *kinds,
        C.safe_ratio("completed_players", "started_players", 100.0).alias("completion_pct"),
    )


def notification_response(events: DataFrame, params: DataFrame) -> DataFrame:
    """Per push message: received, opened, dismissed, and followed by a new session within 24 hours."""
    names = params.where("parameter_name = 'message_name'").select(
        "event_id", F.col("parameter_value").alias("message_name"))
    rows = events.select(
        "event_id", "event_name", "user_pseudo_id", "event_timestamp",
        C.micros_to_datetime("event_timestamp").cast("date").alias("day"))
    name, time = F.col("event_name"), F.col("event_timestamp")
    starts = rows.where(name == SESSION_START)
    # The next start is later on the same day or the first of the next day.  Rows
    # without a player stand alone, so they don't meet in one task.
    later = Window.partitionBy(F.coalesce("user_pseudo_id", "event_id"), "day").orderBy("event_timestamp").rangeBetween(
        1, Window.unboundedFollowing)
    sent = ["notification_receive", "notification_open", "notification_dismiss"]
    rows = rows.where(name.isin(SESSION_START, *sent)).withColumn(
        "later_today", F.count(F.when(name == SESSION_START, 1)).over(later) > 0).where(name != SESSION_START)
    tomorrow = starts.groupBy("user_pseudo_id", F.date_sub("day", 1).alias("day")).agg(
        F.min("event_timestamp").alias("tomorrow"))
    rows = rows.join(tomorrow, ["user_pseudo_id", "day"], "left").join(names, "event_id", "left")
    back = F.col("user_pseudo_id").isNotNull() & time.isNotNull() & (
        F.col("later_today") | F.coalesce(F.col("tomorrow") - time <= 24 * 3600 * 1_000_000, F.lit(False)))
    received, opened, dismissed = (name == n for n in sent)
    return rows.groupBy("message_name").agg(
        F.count_if(received).alias("received"), F.count_if(opened).alias("opened"),
        F.count_if(dismissed).alias("dismissed"),
        F.count_distinct(F.when(received, F.col("user_pseudo_id"))).alias("receiving_players"),
        F.count_distinct(F.when(opened, F.col("user_pseudo_id"))).alias("opening_players"),
        F.count_if(received & back).alias("returned"),
    ).select(
        "*", C.safe_ratio("opened", "received", 100.0).alias("open_pct"),
        C.safe_ratio("returned", "received", 100.0).alias("return_pct"))
