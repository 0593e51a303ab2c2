"""Histories, releases, parameters, purchases and shared events against plain counts over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from rows import param, raw_df, raw_row

from playmetrics import jobs
from playmetrics.operators import catalog, history, purchases, sessions, sharing
from playmetrics.plans.warehouse import Warehouse
from playmetrics.session import materialize

MIDNIGHT = 1709251200000000  # 2024-03-01


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def core(request, spark, data_root):
    data = os.path.join(data_root, request.param)
    if not os.path.isdir(data):
        pytest.skip(f"no {request.param} data set")
    w = jobs.warehouse(spark, data)
    return materialize(w.core_events), materialize(w.core_event_params)


def by_player(events):
    """Each player's events in order of time."""
    players = defaultdict(list)
    for e in sorted((e for e in events if None not in (e.user_pseudo_id, e.event_datetime)),
                    key=lambda e: (e.event_datetime, e.event_id)):
        players[e.user_pseudo_id].append(e)
    return players


def test_history_equals_runs_of_equal_states(core):
    want = set()
    for player, events in by_player(core[0].collect()).items():
        runs = [(state, list(run)) for state, run in
                itertools.groupby(events, key=lambda e: tuple(e[c] for c in history.STATE))]
        starts = [run[0].event_datetime for _, run in runs] + [None]
        want |= {(player, i + 1, starts[i], starts[i + 1], *state, len(run)) for i, (state, run) in enumerate(runs)}
    got = [tuple(r) for r in history.player_history(core[0]).collect()]
    assert len(got) == len(want) and set(got) == want


def test_release_health_equals_counts_by_hand(core):
    events, params = core
    fatal = {p.event_id for p in params.where("parameter_name = 'fatal'").collect()
             if (p.parameter_value or "").lower() in ("1", "true", "t", "yes")}
    releases = defaultdict(list)
    for player, rows in by_player(events.collect()).items():
        numbers = itertools.accumulate(e.event_name == "session_start" for e in rows)
        for _, part in itertools.groupby(zip(numbers, rows), key=lambda x: x[0]):
            part = [e for _, e in part]
            crashes = sum(e.event_name == "app_exception" and e.event_id in fatal for e in part)
            releases[part[0].event_platform, part[0].app_version].append((player, crashes))
    got = {tuple(r[:2]): tuple(r[2:]) for r in sessions.release_health(events, params).collect()}
    assert set(got) == set(releases)
    for release, found in releases.items():
        players, crashed = {p for p, _ in found}, {p for p, n in found if n}
        assert got[release] == pytest.approx((
            len(found), len(players), sum(n for _, n in found), 100 - 100 * len(crashed) / len(players),
            100 * sum(n == 0 for _, n in found) / len(found)))


def test_catalog_equals_counts_by_hand(core):
    events, params = core
    named = Counter(e.event_name for e in events.select("event_name").collect())
    groups = defaultdict(list)
    for p in params.collect():
        groups[p.event_name, p.parameter_name].append(p)
    got = {tuple(r[:2]): r for r in catalog.event_parameter_catalog(events, params).collect()}
    assert set(got) == set(groups)
    slots = ["string_value", "int_value", "float_value", "double_value"]
    for key, rows in groups.items():
        values = {p.parameter_value for p in rows} - {None}
        assert got[key][2:12] == (
            len(rows), 100 * len(rows) / named[key[0]], *[sum(p[s] is not None for p in rows) for s in slots],
            sum(all(p[s] is None for s in slots) for p in rows), len(values),
            min(p.event_date for p in rows), max(p.event_date for p in rows))
    assert {k[1] for k, r in got.items() if r.in_fact} <= {"level", "level_name", "board", "score", "time", *(
        "engagement_time_msec value item_name virtual_currency_name type ad_unit_code currency price product_id "
        "quantity validated").split()}


def test_charges_take_the_earliest_free_purchase(spark):
    def bought(user, second, product="gems"):
        return raw_row(user_pseudo_id=user, event_timestamp=MIDNIGHT + second * 1_000_000, event_name="in_app_purchase",
                       event_params=[param("product_id", s=product)])

    w = Warehouse(raw_df(spark, [
        bought("a", 0), bought("a", 50), bought("a", 100), bought("a", 101, "hat"), bought("b", 0), bought("b", 400),
        bought(None, 0), bought("c", 0, None), bought("d", 5)]))
    charges = [("r1", "a", "gems", 90), ("r2", "a", "gems", 95), ("r3", "a", "gems", 95), ("r4", "b", "gems", 91),
               ("r5", "b", "gems", 400), ("r6", None, "gems", 1), ("r7", "c", None, 1), ("r8", "d", "gems", 4)]
    receipts = spark.createDataFrame(
        [(r, u, p, MIDNIGHT + s * 1_000_000) for r, u, p, s in charges],
        "receipt_id string, user_pseudo_id string, product_id string, charged_timestamp long")
    got = purchases.purchase_reconciliation(w.core_events, w.core_event_params, receipts).collect()
    assert {r.receipt_id: (r.state, r.delay_seconds) for r in got if r.receipt_id} == {
        "r1": ("matched", 90.0), "r2": ("matched", 45.0), "r3": ("not logged", None), "r4": ("not logged", None),
        "r5": ("matched", 0.0), "r6": ("not logged", None), "r7": ("not logged", None), "r8": ("not logged", None)}
    left = Counter((r.user_pseudo_id, r.product_id) for r in got if r.state == "not charged")
    assert left == {("a", "gems"): 1, ("a", "hat"): 1, ("b", "gems"): 1, (None, "gems"): 1, ("c", None): 1, ("d", "gems"): 1}
    assert len({r.event_id for r in got if r.event_id}) == w.core_events.count()
    assert purchases.purchase_reconciliation(w.core_events.limit(0), w.core_event_params, receipts.limit(0)).count() == 0


def test_shared_places_have_enough_players(core, tmp_path):
    events = [e for e in core[0].collect() if e.user_pseudo_id is not None]
    k, places = 5, {tuple(e[c] for c in sharing.PLACE): tuple(e[c] for c in sharing.PLACE) for e in events}

    def few():
        players = defaultdict(set)
        for e in events:
            players[places[tuple(e[c] for c in sharing.PLACE)]].add(e.user_pseudo_id)
        return {place for place, who in players.items() if len(who) < k}

    for i in (3, 2, 1, 0):
        small = few()
        places = {known: place[:i] + (None,) + place[i + 1 :] if place in small else place
                  for known, place in places.items()}
    small = few()
    want = Counter((e.event_date, e.event_name, e.event_platform, *places[tuple(e[c] for c in sharing.PLACE)])
                   for e in events if places[tuple(e[c] for c in sharing.PLACE)] not in small)
    # A secret made up for the test.
    released = sharing.share_events(core[0], str(tmp_path / "shared"), b"0123456789abcdef", k)
    assert Counter(tuple(r[1:]) for r in released.collect()) == want


def test_tokens_are_keyed_hashes(spark):
    import hashlib
    import hmac

    # A secret and players made up for the test.
    secret, players = b"0123456789abcdef", ["a", "b", "ü", ""]
    rows = spark.createDataFrame([(p,) for p in players], "p string")
    got = [r[0] for r in rows.select(sharing.player_token(rows.p, secret)).collect()]
    assert got == [hmac.new(secret, p.encode(), hashlib.sha256).hexdigest() for p in players]
    with pytest.raises(ValueError):
        sharing.player_token(rows.p, b"short")
