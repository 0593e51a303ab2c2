"""Difficulty of levels and boards, allowing for the skill of the players who attempt them.

A player of skill s completes content of difficulty d with chance
1 / (1 + exp(d - s)).  Sought are the skills and difficulties that minimise the
sum of -ln(chance of each actual result) plus half the sum of their squares.

Attempts are folded to one row per player first.  For given difficulties each
player's best skill follows from that player's row alone, so only the
difficulties, one number per level or board, are searched for; a step of the
search is one pass over the folded rows, which adds up its slope per content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import columns as C
from playmetrics.operators.gameplay import content_events
from playmetrics.session import materialize

#: Length of the slope at which the search ends.  The half squares make the
#: sum so curved that no difficulty is then farther from the best one than this.
SLOPE_LIMIT = 1e-5
#: Earlier steps that the search remembers.
REMEMBERED_STEPS = 12
MAX_PASSES = 200


def _chance(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), without overflow."""
    small = np.exp(-np.abs(x))
    return np.where(x >= 0, 1.0, small) / (1.0 + small)


def best_skills(difficulty: np.ndarray, attempts: np.ndarray, won: np.ndarray, player: np.ndarray, players: int) -> np.ndarray:
    """The skill of each player, from one entry per player and content.

    Newton's steps, halved into the interval known to hold the skill when they leave it.
    """
    wins = np.bincount(player, won, players)
    low, high = wins - np.bincount(player, attempts, players), wins
    skill = np.zeros(players)
    for _ in range(200):
        chance = _chance(skill[player] - difficulty)
        slope = skill + np.bincount(player, attempts * chance, players) - wins
        low, high = np.where(slope <= 0, skill, low), np.where(slope >= 0, skill, high)
        step = skill - slope / (1 + np.bincount(player, attempts * chance * (1 - chance), players))
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        moved = np.abs(step - skill).max(initial=0)
        skill = step
        if moved < 1e-12:
            break
    return skill


def minimise(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], scale: np.ndarray) -> np.ndarray:
    """Where a smooth convex function is least; ``measure`` gives its value and slope at a point.

    Quasi-Newton steps from the last few changes of the slope; ``scale`` is about how far
    each coordinate moves per unit of slope.
    """
    point = np.zeros(len(scale))
    value, slope = measure(point)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    passes, size = 1, 1.0
    while np.linalg.norm(slope) > SLOPE_LIMIT:
        if passes >= MAX_PASSES:
            raise RuntimeError(f"no difficulties found in {MAX_PASSES} passes; slope {np.linalg.norm(slope):g}")
        way, shares = slope.copy(), []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way -= shares[-1] * turned
        way *= scale
        for (moved, turned), share in zip(steps, reversed(shares), strict=True):
            way += (share - turned @ way / (moved @ turned)) * moved
        ahead = point - size * way
        next_value, next_slope = measure(ahead)
        passes += 1
        # Near the end values differ by rounding only; a slope that still falls tells enough.
        lower = next_value <= value - 1e-4 * size * (slope @ way)
        if not lower and np.linalg.norm(next_slope) >= np.linalg.norm(slope):
            size /= 2
            continue
        if (ahead - point) @ (next_slope - slope) > 0:
            steps = [*steps, (ahead - point, next_slope - slope)][-REMEMBERED_STEPS:]
        point, value, slope, size = ahead, next_value, next_slope, 1.0
    return point


def fit_difficulties(tries: DataFrame) -> np.ndarray:
    """Difficulty of each content 0, 1, ... of ``tries`` (user_pseudo_id, content, attempts, won)."""
    players = materialize(tries.groupBy("user_pseudo_id").agg(
        F.collect_list("content").alias("content"),
        F.collect_list(F.col("attempts").cast("double")).alias("attempts"),
        F.collect_list(F.col("won").cast("double")).alias("won"),
    ).drop("user_pseudo_id"))
    totals = {r.content: r.attempts for r in tries.groupBy("content").agg(F.sum("attempts").alias("attempts")).collect()}
    contents = max(totals, default=-1) + 1

    def measure(difficulty: np.ndarray) -> tuple[float, np.ndarray]:
        def pass_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            value, slope = 0.0, np.zeros(contents)
            for batch in batches:
                content, attempts, won = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
                player = np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy(zero_copy_only=False))
                skill = best_skills(difficulty[content], attempts, won, player, len(batch))
                ahead = skill[player] - difficulty[content]
                value += float((attempts * np.logaddexp(0, ahead) - won * ahead).sum() + skill @ skill / 2)
                slope += np.bincount(content, won - attempts * _chance(ahead), contents)
            # The value travels as one more content.
            yield pa.record_batch([pa.array(np.arange(contents + 1)), pa.array(np.r_[slope, value])], names=["content", "part"])

        parts = players.mapInArrow(pass_over, "content long, part double").groupBy("content").agg(F.sum("part").alias("part"))
        sums = np.zeros(contents + 1)
        for content, part in parts.collect():
            sums[content] = part
        return float(sums[-1] + difficulty @ difficulty / 2), sums[:-1] + difficulty

    # At even chances an attempt adds a quarter to the curvature.
    return minimise(measure, np.array([1 / (1 + totals.get(c, 0) / 4) for c in range(contents)]))


def fair_content_difficulty(events: DataFrame, params: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Per attempted level or board: attempts, players, share won, and share a player of skill 0 would win.

    An attempt is a completion or a failure by a known player.  Only one row per
    content passes through the driver.
    """
    dim_content = materialize(dim_content)
    action = C.level_action("event_name")
    tries = content_events(events, params, dim_content).where(
        F.col("user_pseudo_id").isNotNull() & action.isin("Complete", "Fail"))
    tries = materialize(tries.groupBy((F.col("game_content_key") - 1).alias("content"), "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(action == "Complete").alias("won")))
    fair = 100 * _chance(-fit_difficulties(tries))
    fair = tries.sparkSession.createDataFrame(list(enumerate(fair.tolist())), "content long, fair_win_pct double")
    counted = tries.groupBy("content").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("players"), F.sum("won").alias("won"))
    named = dim_content.select("game_mode", "content_id", (F.col("game_content_key") - 1).alias("content"))
    return counted.join(fair, "content").join(named, "content").select(
        "game_mode", "content_id", "attempts", "players",
        (F.lit(100.0) * F.col("won") / F.col("attempts")).alias("win_pct"), "fair_win_pct")
