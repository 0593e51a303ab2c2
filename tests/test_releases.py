"""Releases: readers keep a whole warehouse through failed builds, new dates and a return to an earlier one.

RAW rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import param, raw_df, raw_row

from playmetrics.plans import warehouse as W

STAMP = 1709294400000000


def events(spark):
    """Four days; some events come again on a later day, with another country or parameter."""
    rows = []
    for day in range(4):
        date = dt.date(2024, 3, 1 + day)
        for i in range(6):
            place = {"continent": "Europe", "country": "Norway", "region": None, "city": None}
            rows.append(raw_row(
                event_date=date, event_timestamp=STAMP + day * 86_400_000_000 + i, user_pseudo_id=f"p{(7 * day + i) % 9}",
                event_name="level_start" if i % 2 else "post_score", geo=place,
                event_params=[param("level", i=i), param("score", i=10 * day)], user_properties=None))
        if day:
            again = dict(rows[6 * (day - 1) + 1], event_date=date, event_params=[param("level", i=0), param("board", s="m")])
            again["geo"] = dict(again["geo"], country="Chile" if day > 1 else "Peru")
            rows += [again, dict(rows[0], event_date=date), raw_row(event_date=date, event_timestamp=None)]
    return raw_df(spark, rows)


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def contents(spark, root):
    now = W.Published(spark, root)
    return {name: sorted(map(str, now.read(name).collect())) for name in W.ALL_TABLES}


def test_new_dates_give_what_a_rebuild_gives(spark, tmp_path, monkeypatch):
    raw, root = events(spark), str(tmp_path / "a")
    W.rebuild_warehouse(raw.where("event_date < '2024-03-03'"), root)
    before = contents(spark, root)

    # A run that stops halfway leaves the earlier release and starts again at its date.
    build_marts = W.build_marts
    monkeypatch.setattr(W, "build_marts", lambda build: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        W.advance_warehouse(raw, root)
    assert contents(spark, root) == before
    monkeypatch.setattr(W, "build_marts", build_marts)

    runs = W.advance_warehouse(raw, root).collect()
    W.rebuild_warehouse(raw, str(tmp_path / "b"))
    one, other = W.Published(spark, root), W.Published(spark, str(tmp_path / "b"))
    for name in W.ALL_TABLES:
        assert same(one.read(name), other.read(name)), name
    assert [r.event_date.day for r in runs] == [3, 4]
    trusted = [before_rows := len(before["core_events"])] + [r.trusted_events for r in runs]
    assert [b - a for a, b in zip(trusted, trusted[1:])] == [r.new_events for r in runs] and before_rows
    ids = {name: {r.event_id: r for r in W.Warehouse(raw.where(f"event_date <= '2024-03-0{day}'")).core_events.collect()}
           for name, day in (("a", 2), ("b", 3), ("c", 4))}
    changed = [sum(ids[y][i] != ids[x][i] for i in ids[x]) for x, y in ("ab", "bc")]
    assert [r.replaced_events for r in runs] == changed and sum(changed) > 0
    assert W.advance_warehouse(raw, root).count() == 0
    assert W.Published(spark, root).release == one.release


def test_a_failed_build_is_kept_out_and_an_earlier_release_comes_back(spark, tmp_path):
    raw, root = events(spark), str(tmp_path)
    W.rebuild_warehouse(raw.where("event_date < '2024-03-03'"), root)
    first, old = W.Published(spark, root), contents(spark, root)
    W.rebuild_warehouse(raw, root)
    new = contents(spark, root)
    assert new != old

    build = W.Build(spark, root)
    build.write("dim_user", build.read("dim_user").unionByName(build.read("dim_user")))
    with pytest.raises(W.ChecksFailed, match="dim_user_duplicates"):
        W.keep_checks(build, "mart", W.mart_checks({n: build.read(n) for n in W.CORE_TABLES + W.MART_TABLES}))
    assert contents(spark, root) == new
    kept = spark.read.parquet(f"{root}/checks/mart")
    assert kept.select("release").distinct().count() == 3
    assert kept.where((F.col("release") == build.release) & F.col("result").contains('"passed":false')).count() == 1

    # An open reader stays with its release.
    assert sorted(map(str, first.read("core_events").collect())) == old["core_events"]
    W.roll_back(spark, root, first.release)
    assert contents(spark, root) == old
    assert spark.table("core.core_events").count() == len(old["core_events"])
    with pytest.raises(ValueError, match="no release"):
        W.roll_back(spark, root, "unknown")


def test_every_validation_query_is_kept(spark, tmp_path):
    W.rebuild_warehouse(events(spark), str(tmp_path))
    kept = {r.check_name for layer in ("staging", "core", "mart")
            for r in spark.read.parquet(f"{tmp_path}/checks/{layer}").select("check_name").distinct().collect()}
    may_be_empty = {"unclassified_events", "key_property_coverage", "dim_user_duplicates", "dim_content_duplicates", "fact_duplicates",
                 "gameplay_missing_content"}
    assert len(kept | may_be_empty) == 41
    assert not kept & {"fact_duplicates", "dim_user_duplicates"}
