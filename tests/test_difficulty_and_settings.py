"""Fair difficulty and effects of settings against plain computations over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest

from playmetrics import jobs
from playmetrics.operators import difficulty, gameplay, settings
from playmetrics.session import materialize


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    data = os.path.join(data_root, request.param)
    if not os.path.isdir(data):
        pytest.skip(f"no {request.param} data set")
    w = jobs.warehouse(spark, data)
    return [materialize(t) for t in (w.core_events, w.core_event_params, w.core_user_properties, w.dim_game_content)]


def best_numbers(tries):
    """Difficulties by Newton's method on all skills and difficulties at once; tries: (player, content, won)."""
    players, contents = (sorted({t[i] for t in tries}) for i in (0, 1))
    one = np.array([players.index(t[0]) for t in tries], int)
    other = np.array([len(players) + contents.index(t[1]) for t in tries], int)
    won = np.array([t[2] for t in tries], float)
    x = np.zeros(len(players) + len(contents))
    for _ in range(100):
        chance = 1 / (1 + np.exp(x[other] - x[one]))
        slope, curve = x.copy(), np.eye(len(x))
        np.add.at(slope, one, chance - won)
        np.add.at(slope, other, won - chance)
        for a, b, sign in ((one, one, 1), (other, other, 1), (one, other, -1), (other, one, -1)):
            np.add.at(curve, (a, b), sign * chance * (1 - chance))
        x -= np.linalg.solve(curve, slope)
    assert np.abs(slope).max() < 1e-9
    return dict(zip(contents, x[len(players):], strict=True))


def test_fair_difficulty_equals_newton_on_all_numbers(tables):
    events, params, _, content = tables
    names = {"level_complete": 1, "level_complete_quickplay": 1, "level_fail": 0, "level_fail_quickplay": 0}
    rows = gameplay.content_events(events, params, content).collect()
    tries = [(r.user_pseudo_id, (r._content_mode, r._content_id), names[r.event_name]) for r in rows
             if r.event_name in names and r.user_pseudo_id is not None]
    want = best_numbers(tries)
    got = {(r.game_mode, r.content_id): r for r in difficulty.fair_content_difficulty(events, params, content).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        mine = [t for t in tries if t[1] == key]
        assert (r.attempts, r.players) == (len(mine), len({t[0] for t in mine}))
        assert r.win_pct == pytest.approx(100 * sum(t[2] for t in mine) / len(mine))
        assert r.fair_win_pct == pytest.approx(100 / (1 + np.exp(want[key])), rel=1e-4)


def test_difficulties_of_players_who_always_win_and_of_no_attempts(spark):
    schema = "user_pseudo_id string, content long, attempts long, won long"
    rows = [("always", 0, 100_000, 100_000), ("always", 2, 1, 0), ("never", 2, 5_000, 0), ("one", 0, 1, 1)]
    found = difficulty.fit_difficulties(spark.createDataFrame(rows, schema))
    assert found[1] == 0 and found[0] < 0 < found[2]
    assert len(difficulty.fit_difficulties(spark.createDataFrame([], schema))) == 0


def test_setting_effects_equal_counts_by_hand(spark, tables):
    events, _, properties, _ = tables
    dates, bought = defaultdict(set), defaultdict(set)
    rows = events.select("user_pseudo_id", "event_date", "event_name").collect()
    for player, date, name in rows:
        dates[player].add(date)
        if name == "in_app_purchase":
            bought[player].add(date)
    last, day = max(r.event_date for r in rows), dt.timedelta(1)
    first_values = {}
    for p in sorted(properties.where("event_id is not null").collect(), key=lambda p: (p.event_datetime, p.event_id)):
        if p.property_name in settings.GAME_SETTINGS and None not in (p.property_value, p.user_pseudo_id):
            first_values.setdefault((p.property_name, p.user_pseudo_id), p.property_value)
    want = defaultdict(list)
    for (name, player), value in first_values.items():
        start = min(dates[player])
        if start + 13 * day <= last:
            want[name, value].append((any(7 <= (d - start).days <= 13 for d in dates[player]),
                                      any((d - start).days <= 13 for d in bought[player])))
    got = {(r.property_name, r.property_value): r for r in settings.game_setting_effects(events, properties).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        n, back, paid = len(want[key]), sum(o[0] for o in want[key]), sum(o[1] for o in want[key])
        assert (r.players, r.returned_players, r.purchasing_players) == (n, back, paid)
        assert (r.return_pct, r.purchase_pct) == (pytest.approx(100 * back / n), pytest.approx(100 * paid / n))
    for name in {k[0] for k in want}:
        values = sorted(v for n, v in want if n == name)
        for i, column in enumerate(("return_p_value", "purchase_p_value")):
            told = {got[name, v][column] for v in values}
            pairs = [(float(o[i]), Vectors.dense(values.index(v))) for v in values for o in want[name, v]]
            if len(values) == 1 or len({p[0] for p in pairs}) == 1:
                assert told == {None}
                continue
            test = ChiSquareTest.test(spark.createDataFrame(pairs, ["outcome", "value"]), "value", "outcome", True).first()
            assert len(told) == 1 and told.pop() == pytest.approx(test.pValue, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize(("statistic", "freedom", "chance"), [
    (3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05),
    (18.307038053275146, 10, 0.05), (0.0, 4, 1.0)])
def test_chi_squared_tail_at_known_quantiles(statistic, freedom, chance):
    assert settings.chi_squared_tail(statistic, freedom) == pytest.approx(chance, rel=1e-9)
