"""Publishing: a full rebuild writes the thirteen tables and is repeatable."""

from __future__ import annotations

from playmetrics import jobs
from playmetrics.plans import warehouse as W
from playmetrics.sources.raw import read_raw


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_publishes_all_tables_and_repeats(spark, small_dir, tmp_path):
    raw = read_raw(spark, jobs.raw_path(small_dir))
    counts, checks = W.rebuild_warehouse(raw, str(tmp_path / "a"))
    rows = {r.table_name: (r.layer, r.row_count) for r in counts.collect()}
    assert len(rows) == 13
    assert rows["fact_events"][1] == rows["core_events"][1]
    assert rows["daily_kpis"][1] == rows["dim_date"][1]
    e2e = checks["end_to_end_reconciliation"].first()
    assert e2e.core_event_rows == e2e.fact_event_rows == e2e.daily_kpi_event_rows

    w = jobs.warehouse(spark, small_dir)
    a = W.Published(spark, str(tmp_path / "a"))
    for name in ("core_events", "core_event_params", "dim_user", "daily_kpis",
                 "gameplay_performance"):
        assert _same(a.read(name).select(*w.table(name).columns), w.table(name)), name

    W.rebuild_warehouse(raw, str(tmp_path / "b"))
    b = W.Published(spark, str(tmp_path / "b"))
    for name in W.STAGING_TABLES + W.CORE_TABLES + W.MART_TABLES:
        assert _same(a.read(name), b.read(name)), name
