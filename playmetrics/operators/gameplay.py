"""Gameplay performance mart: reach, actions, players, scores and difficulty per level or board.

Plan shape: trusted events get their content key from a broadcast (size
checked) of the small content dimension; rows without content are dropped
before any shuffle.  They are folded to one row per (content, player, date)
with partial aggregation, and only that much smaller table feeds the
distinct counts per content.  The result is laid on the content dimension so
content without events still gets a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import columns as C
from playmetrics.operators.facts import with_content_ref, pivot_params
from playmetrics.session import materialize, sized_broadcast

CONTENT_ID_COLUMNS = ["game_mode", "content_id", "game_content_key"]
DIM_COLUMNS = [
    "game_content_key", "game_mode", "content_id", "content_name", "level_number",
    "board_code", "content_sort_order",
]

_ACTIONS = {"starts": "Start", "ends": "End", "completions": "Complete", "failures": "Fail",
            "retries": "Retry", "resets": "Reset"}
_PLAYER_ACTIONS = {"starting_players": "starts", "completing_players": "completions",
                   "failing_players": "failures", "retrying_players": "retries",
                   "resetting_players": "resets"}

MEASURES = {
    "reach": ["first_event_date", "last_event_date", "total_gameplay_events", "unique_players",
              "active_dates"],
    "actions": list(_ACTIONS),
    "players": list(_PLAYER_ACTIONS),
    "scores": ["scores_posted", "average_score", "highest_score"],
    "extra_steps": ["extra_step_events", "total_extra_steps_used", "extra_step_users"],
    "difficulty": [
        "completion_event_ratio_pct", "failure_event_ratio_pct", "retry_event_ratio_pct",
        "reset_event_ratio_pct", "completing_player_ratio_pct", "failing_player_ratio_pct",
        "retries_per_completion", "failures_per_completion",
    ],
}
MEASURE_COLUMNS = [c for cols in MEASURES.values() for c in cols]


def content_events(events: DataFrame, params: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Trusted events that match a content row, with the columns the mart needs."""
    pivot = pivot_params(params).select("event_id", "level_number", "board_code", "score",
                                        "event_value")
    base = events.select("event_id", "event_date", "event_name", "user_pseudo_id").join(
        pivot, "event_id", "left"
    )
    content = sized_broadcast(
        dim_content.select(
            F.col("game_mode").alias("_content_mode"),
            F.col("content_id").alias("_content_id"),
            "game_content_key",
        )
    )
    return with_content_ref(base).join(content, ["_content_mode", "_content_id"], "inner")


def content_measures(rows: DataFrame) -> DataFrame:
    """Measures per game_content_key that has rows, with no distinct-count ``Expand``.

    Stage 1 folds rows to (content, player, date) with partial aggregation.
    The folded rows are stored, as two folds read them: per (content, player)
    for counts and who did what, and per (content, date) for the date
    measures.  Player and date counts are then plain counts of folded rows,
    so no row is copied once per distinct aggregate.
    """
    name = F.col("event_name")
    action = C.level_action(name)
    stage1 = materialize(rows.groupBy("game_content_key", "user_pseudo_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(action == a).alias(c) for c, a in _ACTIONS.items()],
        F.count("score").alias("scores_posted"),
        F.sum(F.col("score").cast("decimal(19,0)")).alias("score_sum"),
        F.max("score").alias("highest_score"),
        F.count_if(name == "use_extra_steps").alias("extra_step_events"),
        F.sum(F.when(name == "use_extra_steps", F.col("event_value"))).alias("extra_steps_sum"),
    ))
    counted = ["events", *_ACTIONS, "scores_posted", "extra_step_events"]
    per_player = stage1.groupBy("game_content_key", "user_pseudo_id").agg(
        *[F.sum(c).alias(c) for c in counted],
        F.sum("score_sum").alias("score_sum"),
        F.max("highest_score").alias("highest_score"),
        F.sum("extra_steps_sum").alias("extra_steps_sum"),
    )
    player = F.col("user_pseudo_id").isNotNull()

    def players_with(c: str) -> Column:
        return F.count_if(player & (F.col(c) > 0))

    def total(c: str) -> Column:
        return F.sum(c).cast("bigint")

    by_player = per_player.groupBy("game_content_key").agg(
        total("events").alias("total_gameplay_events"),
        F.count_if(player).alias("unique_players"),
        *[total(c).alias(c) for c in _ACTIONS],
        *[players_with(src).alias(c) for c, src in _PLAYER_ACTIONS.items()],
        total("scores_posted").alias("scores_posted"),
        F.sum("score_sum").alias("score_sum"),
        F.max("highest_score").alias("highest_score"),
        total("extra_step_events").alias("extra_step_events"),
        F.sum("extra_steps_sum").alias("extra_steps_sum"),
        players_with("extra_step_events").alias("extra_step_users"),
    )
    by_date = (
        stage1.groupBy("game_content_key", "event_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("game_content_key")
        .agg(
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
            F.count("event_date").alias("active_dates"),
        )
    )
    return by_player.join(by_date, "game_content_key")


def _finish() -> list[Column]:
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = {
        "first_event_date": F.col("first_event_date"),
        "last_event_date": F.col("last_event_date"),
        "total_gameplay_events": z("total_gameplay_events"),
        "unique_players": z("unique_players"),
        "active_dates": z("active_dates"),
        **{c: z(c) for c in _ACTIONS},
        **{c: z(c) for c in _PLAYER_ACTIONS},
        "scores_posted": z("scores_posted"),
        "average_score": C.safe_ratio(F.col("score_sum"), F.col("scores_posted")),
        "highest_score": F.col("highest_score").cast("bigint"),
        "extra_step_events": z("extra_step_events"),
        "total_extra_steps_used": F.coalesce(F.col("extra_steps_sum"), F.lit(0.0)).cast("double"),
        "extra_step_users": z("extra_step_users"),
        "completion_event_ratio_pct": C.safe_ratio(z("completions"), z("starts"), 100.0),
        "failure_event_ratio_pct": C.safe_ratio(z("failures"), z("starts"), 100.0),
        "retry_event_ratio_pct": C.safe_ratio(z("retries"), z("starts"), 100.0),
        "reset_event_ratio_pct": C.safe_ratio(z("resets"), z("starts"), 100.0),
        "completing_player_ratio_pct": C.safe_ratio(
            z("completing_players"), z("starting_players"), 100.0
        ),
        "failing_player_ratio_pct": C.safe_ratio(
            z("failing_players"), z("starting_players"), 100.0
        ),
        "retries_per_completion": C.safe_ratio(z("retries"), z("completions")),
        "failures_per_completion": C.safe_ratio(z("failures"), z("completions")),
    }
    return [out[c].alias(c) for c in MEASURE_COLUMNS]


def gameplay_performance(
    events: DataFrame, params: DataFrame, dim_content: DataFrame
) -> DataFrame:
    """The 37-column mart: every content row with all its measures (0 / NULL when unplayed)."""
    return performance_of(content_events(events, params, dim_content), dim_content)


def performance_of(rows: DataFrame, dim_content: DataFrame) -> DataFrame:
    """The mart from events with a content key, such as those of the fact."""
    measures = content_measures(rows)
    joined = dim_content.select(*DIM_COLUMNS).join(measures, "game_content_key", "left")
    return joined.select(*DIM_COLUMNS, *_finish())


def content_family(
    events: DataFrame, params: DataFrame, dim_content: DataFrame, family: str
) -> DataFrame:
    """One family of content measures, identified by game_mode, content_id and key."""
    return gameplay_performance(events, params, dim_content).select(
        *CONTENT_ID_COLUMNS, *MEASURES[family]
    )
