"""Daily KPI mart: activity, engagement, modes, scores, economy and purchases per day.

Plan shape: the trusted events (with their parameter pivot) are aggregated
first to one row per (event_date, player) with partial aggregation map-side,
then to one row per day.  Distinct-player counts become plain counts of
flagged (date, player) rows, so there is no ``Expand`` and no per-day
collection of players; a player sending a large share of the rows is folded
before the first shuffle.  The per-day result is laid on the calendar with a
left join, filling empty days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics import rules
from playmetrics.functions import columns as C

CALENDAR_COLUMNS = [
    "date_key", "calendar_date", "calendar_year", "calendar_quarter", "month_number",
    "month_name", "year_month", "week_of_year", "week_start_date", "day_of_week_number",
    "day_name", "is_weekend",
]

_PROGRESSIVE = {
    "progressive_starts": "level_start",
    "progressive_completions": "level_complete",
    "progressive_failures": "level_fail",
    "progressive_retries": "level_retry",
    "progressive_resets": "level_reset",
}
_QUICKPLAY = {
    "quickplay_starts": "level_start_quickplay",
    "quickplay_completions": "level_complete_quickplay",
    "quickplay_failures": "level_fail_quickplay",
    "quickplay_retries": "level_retry_quickplay",
    "quickplay_resets": "level_reset_quickplay",
}

# Output columns of each family, in mart order.
MEASURES = {
    "activity": [
        "total_events", "daily_active_users", "sessions", "session_users", "new_users",
        "average_events_per_user", "average_sessions_per_user",
    ],
    "engagement": [
        "total_engagement_seconds", "engaged_users", "average_engagement_seconds_per_user",
        "average_engagement_seconds_per_session",
    ],
    "progressive": list(_PROGRESSIVE)
    + ["progressive_players", "progressive_completion_event_ratio_pct"],
    "quickplay": list(_QUICKPLAY) + ["quickplay_players", "quickplay_completion_event_ratio_pct"],
    "scores": ["scores_posted", "average_score", "highest_score"],
    "economy": [
        "extra_step_events", "total_extra_steps_used", "ad_reward_events", "ad_reward_users",
        "virtual_currency_spend_events",
    ],
    "purchases": [
        "purchase_events", "purchasing_users", "validated_purchase_events", "purchaser_rate_pct",
    ],
}
MEASURE_COLUMNS = [c for cols in MEASURES.values() for c in cols]
# Measures that are NULL (not 0) on a day without events.
NULLABLE_MEASURES = {
    "average_events_per_user", "average_sessions_per_user",
    "average_engagement_seconds_per_user", "average_engagement_seconds_per_session",
    "progressive_completion_event_ratio_pct", "quickplay_completion_event_ratio_pct",
    "average_score", "highest_score", "purchaser_rate_pct",
}


def _n(name: str) -> Column:
    return F.count_if(F.col("event_name") == name)


def _has(cond: Column) -> Column:
    return F.max(cond.cast("int"))


def _per_player_day(enriched: DataFrame) -> DataFrame:
    """Stage 1: one row per (event_date, user_pseudo_id), the NULL player included."""
    name = F.col("event_name")
    is_post = name == "post_score"
    post_score = F.when(is_post, F.col("score"))
    return enriched.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((name == "session_start") & F.col("event_id").isNotNull()).alias("sessions"),
        _has(name == "session_start").alias("f_session"),
        _has(name == "first_open").alias("f_new"),
        # Sums of 64-bit values are kept as decimals, which they can't overflow.
        F.sum(
            F.when(name == "user_engagement", F.coalesce(F.col("engagement_time_msec"), F.lit(0)))
            .cast("decimal(19,0)")
        ).alias("engagement_msec"),
        _has(name == "user_engagement").alias("f_engaged"),
        *[_n(event).alias(col) for col, event in _PROGRESSIVE.items()],
        _has(name.isin(rules.PROGRESSIVE_CONTENT_EVENTS)).alias("f_progressive"),
        *[_n(event).alias(col) for col, event in _QUICKPLAY.items()],
        _has(C.is_quickplay(name)).alias("f_quickplay"),
        F.count(post_score).alias("scores_posted"),
        F.sum(post_score.cast("decimal(19,0)")).alias("score_sum"),
        F.max(post_score).alias("highest_score"),
        _n("use_extra_steps").alias("extra_step_events"),
        F.sum(F.when(name == "use_extra_steps", F.col("event_value"))).alias("extra_steps_sum"),
        _n("ad_reward").alias("ad_reward_events"),
        _has(name == "ad_reward").alias("f_ad_reward"),
        _n("spend_virtual_currency").alias("virtual_currency_spend_events"),
        _n("in_app_purchase").alias("purchase_events"),
        _has(name == "in_app_purchase").alias("f_purchase"),
        F.count_if((name == "in_app_purchase") & F.col("is_purchase_validated")).alias(
            "validated_purchase_events"
        ),
    )


def daily_measures(enriched: DataFrame) -> DataFrame:
    """Stage 2: the daily measures for each event_date that has trusted rows."""
    player = F.col("user_pseudo_id").isNotNull()

    def users(flag: str) -> Column:
        return F.count_if(player & (F.col(flag) == 1))

    def total(c: str) -> Column:
        return F.sum(c).cast("bigint")

    day = _per_player_day(enriched).groupBy("event_date").agg(
        total("events").alias("total_events"),
        F.count_if(player).alias("daily_active_users"),
        total("sessions").alias("sessions"),
        users("f_session").alias("session_users"),
        users("f_new").alias("new_users"),
        F.sum("engagement_msec").alias("engagement_msec"),
        users("f_engaged").alias("engaged_users"),
        *[total(c).alias(c) for c in _PROGRESSIVE],
        users("f_progressive").alias("progressive_players"),
        *[total(c).alias(c) for c in _QUICKPLAY],
        users("f_quickplay").alias("quickplay_players"),
        total("scores_posted").alias("scores_posted"),
        F.sum("score_sum").alias("score_sum"),
        F.max("highest_score").alias("highest_score"),
        total("extra_step_events").alias("extra_step_events"),
        F.sum("extra_steps_sum").alias("extra_steps_sum"),
        total("ad_reward_events").alias("ad_reward_events"),
        users("f_ad_reward").alias("ad_reward_users"),
        total("virtual_currency_spend_events").alias("virtual_currency_spend_events"),
        total("purchase_events").alias("purchase_events"),
        users("f_purchase").alias("purchasing_users"),
        total("validated_purchase_events").alias("validated_purchase_events"),
    )
    return day


def activity_counts(events: DataFrame) -> DataFrame:
    """Per event_date: events, active players, sessions, session players and new players."""
    name = F.col("event_name")
    per_player = events.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((name == "session_start") & F.col("event_id").isNotNull()).alias("sessions"),
        _has(name == "session_start").alias("f_session"),
        _has(name == "first_open").alias("f_new"),
    )
    player = F.col("user_pseudo_id").isNotNull()
    return per_player.groupBy("event_date").agg(
        F.sum("events").cast("bigint").alias("total_events"),
        F.count_if(player).alias("daily_active_users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.count_if(player & (F.col("f_session") == 1)).alias("session_users"),
        F.count_if(player & (F.col("f_new") == 1)).alias("new_users"),
    )


def activity_columns(joined: DataFrame) -> DataFrame:
    """calendar_date plus the activity family from per-day counts (0 / NULL on empty days)."""
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in MEASURES["activity"][:5]}
    return joined.select(
        "calendar_date",
        *[cols[c].alias(c) for c in MEASURES["activity"][:5]],
        C.safe_ratio(cols["total_events"], cols["daily_active_users"]).alias(
            "average_events_per_user"
        ),
        C.safe_ratio(cols["sessions"], cols["daily_active_users"]).alias(
            "average_sessions_per_user"
        ),
    )


def _finish(row: DataFrame) -> list[Column]:
    """Ratios and fills, computed after the calendar join so empty days get 0 / NULL."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    active = z("daily_active_users")
    sessions = z("sessions")
    engagement_seconds = (
        F.coalesce(F.col("engagement_msec"), F.lit(0)).cast("double") / F.lit(1000.0)
    )
    out = {
        "total_events": z("total_events"),
        "daily_active_users": active,
        "sessions": sessions,
        "session_users": z("session_users"),
        "new_users": z("new_users"),
        "average_events_per_user": C.safe_ratio(z("total_events"), active),
        "average_sessions_per_user": C.safe_ratio(sessions, active),
        "total_engagement_seconds": engagement_seconds,
        "engaged_users": z("engaged_users"),
        "average_engagement_seconds_per_user": C.safe_ratio(engagement_seconds, active),
        "average_engagement_seconds_per_session": C.safe_ratio(engagement_seconds, sessions),
        **{c: z(c) for c in _PROGRESSIVE},
        "progressive_players": z("progressive_players"),
        "progressive_completion_event_ratio_pct": C.safe_ratio(
            z("progressive_completions"), z("progressive_starts"), 100.0
        ),
        **{c: z(c) for c in _QUICKPLAY},
        "quickplay_players": z("quickplay_players"),
        "quickplay_completion_event_ratio_pct": C.safe_ratio(
            z("quickplay_completions"), z("quickplay_starts"), 100.0
        ),
        "scores_posted": z("scores_posted"),
        "average_score": C.safe_ratio(F.col("score_sum"), F.col("scores_posted")),
        "highest_score": F.col("highest_score").cast("bigint"),
        "extra_step_events": z("extra_step_events"),
        "total_extra_steps_used": F.coalesce(F.col("extra_steps_sum"), F.lit(0.0)).cast("double"),
        "ad_reward_events": z("ad_reward_events"),
        "ad_reward_users": z("ad_reward_users"),
        "virtual_currency_spend_events": z("virtual_currency_spend_events"),
        "purchase_events": z("purchase_events"),
        "purchasing_users": z("purchasing_users"),
        "validated_purchase_events": z("validated_purchase_events"),
        "purchaser_rate_pct": C.safe_ratio(z("purchasing_users"), active, 100.0),
    }
    return [out[c].alias(c) for c in MEASURE_COLUMNS]


def daily_kpis(enriched: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The 49-column daily mart: calendar attributes plus every daily measure.

    ``enriched`` is the trusted events joined to their parameter pivot; the
    calendar is small (one row per day) and is the preserved side of the join.
    """
    day = daily_measures(enriched)
    cal = dim_date.select(*CALENDAR_COLUMNS)
    joined = cal.join(day, cal["calendar_date"] == day["event_date"], "left")
    return joined.select(*CALENDAR_COLUMNS, *_finish(joined))


def daily_family(enriched: DataFrame, dim_date: DataFrame, family: str) -> DataFrame:
    """One family of daily measures (activity, engagement, ...) for every calendar day."""
    return daily_kpis(enriched, dim_date).select("calendar_date", *MEASURES[family])
