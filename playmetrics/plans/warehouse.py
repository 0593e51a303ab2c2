"""The warehouse build: RAW -> staging -> core -> dimensions, fact and marts.

``Warehouse`` wires the layer functions together lazily and caches nothing, so
every query sees the RAW files as they are.  Builds that read a core table
several times write it first (``rebuild_warehouse``).  Surrogate-keyed tables (the
dimensions and the fact) are checkpointed to the shared checkpoint folder,
because their numbering must not change between passes.  Everything else
stays a lazy plan that Catalyst optimises end to end.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import core, dimensions, facts, gameplay, kpis, quality, staging
from playmetrics.plans.releases import (ALL_TABLES, CORE_TABLES, LAYER_OF, LAYOUT, MART_TABLES, STAGING_TABLES,
                                        Build, Published, roll_back)
from playmetrics.session import materialize, short_lived_shuffles
from playmetrics.sources.raw import read_raw


__all__ = [
    "ALL_TABLES", "CORE_TABLES", "MART_TABLES", "STAGING_TABLES", "Build", "ChecksFailed", "Published", "Warehouse",
    "advance_warehouse", "core_to_marts", "count_rows", "raw_to_staging", "rebuild_warehouse", "roll_back",
    "staging_to_core",
]


class Warehouse:
    """All thirteen tables (and helpers) derived from one RAW DataFrame."""

    def __init__(self, raw: DataFrame, loaded_at: dt.datetime | None = None):
        self.raw = raw
        self.loaded_at = loaded_at or staging.DEFAULT_LOADED_AT

    @classmethod
    def from_path(
        cls, spark: SparkSession, raw_path: str, loaded_at: dt.datetime | None = None
    ) -> Warehouse:
        return cls(read_raw(spark, raw_path), loaded_at)

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw, self.loaded_at)

    @cached_property
    def stg_event_params(self) -> DataFrame:
        return staging.stg_event_params(self.raw, self.loaded_at)

    @cached_property
    def stg_user_properties(self) -> DataFrame:
        return staging.stg_user_properties(self.raw, self.loaded_at)

    # core ------------------------------------------------------------------
    @cached_property
    def core_events(self) -> DataFrame:
        return core.core_events(self.stg_events)

    @cached_property
    def core_event_params(self) -> DataFrame:
        return core.core_event_params(self.stg_event_params, self.core_events)

    @cached_property
    def core_user_properties(self) -> DataFrame:
        return core.core_user_properties(self.stg_user_properties, self.core_events)

    # dimensions ------------------------------------------------------------
    @cached_property
    def dim_event(self) -> DataFrame:
        return dimensions.dim_event(self.core_events)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.core_events)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.dim_user(self.core_events)

    @cached_property
    def dim_game_content(self) -> DataFrame:
        return dimensions.dim_game_content(self.core_event_params)

    # fact and marts ----------------------------------------------------------
    @cached_property
    def enriched_events(self) -> DataFrame:
        """Trusted events with their pivoted parameters (no keys, no numbering)."""
        return facts.events_with_params(self.core_events, self.core_event_params)

    @cached_property
    def fact_events(self) -> DataFrame:
        return facts.fact_events(
            self.core_events, self.core_event_params, self.dim_event, self.dim_user,
            self.dim_game_content,
        )

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact without its own key; counting it sorts and stores nothing."""
        return facts.fact_rows(
            self.core_events, self.core_event_params, self.dim_event, self.dim_user,
            self.dim_game_content,
        )

    @cached_property
    def fact_dimension_keys(self) -> DataFrame:
        return facts.fact_dimension_keys(
            self.core_events, self.core_event_params, self.dim_event, self.dim_user,
            self.dim_game_content,
        )

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return kpis.daily_kpis(self.enriched_events, self.dim_date)

    @cached_property
    def gameplay_performance(self) -> DataFrame:
        return gameplay.gameplay_performance(
            self.core_events, self.core_event_params, self.dim_game_content
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# --- checks -----------------------------------------------------------------------

#: Columns of a check that must be 0, and groups of columns that must agree.
MUST_BE_ZERO = {
    "core_params_duplicates": ("duplicated_parameter_keys", "extra_parameter_rows"),
    "core_params_orphans": ("orphan_parameter_rows",),
    "core_properties_duplicates": ("duplicated_property_keys", "extra_property_rows"),
    "core_properties_orphans": ("orphan_property_rows",),
    # An event without a name has no event key.
    "fact_missing_keys": ("missing_date_keys", "missing_user_keys"),
    # Lists each repeated event.
    "fact_duplicates": ("copies",),
    "release_gate": ("failures",),
}
MUST_BE_EQUAL = {
    "fact_grain": [("core_event_rows", "fact_event_rows", "distinct_fact_keys")],
    "daily_kpis_grain": [("daily_rows", "distinct_date_keys")],
    "daily_kpis_reconciliation": [
        ("fact_total_events", "kpi_total_events"),
        ("fact_progressive_completions", "kpi_progressive_completions"),
        ("fact_quickplay_completions", "kpi_quickplay_completions"),
    ],
    "gameplay_grain": [("performance_rows", "distinct_content_keys")],
    "gameplay_reconciliation": [("mart_starts", "fact_starts"), ("mart_completions", "fact_completions")],
    "end_to_end_reconciliation": [("core_event_rows", "fact_event_rows", "daily_kpi_event_rows")],
}


class ChecksFailed(RuntimeError):
    """A build did not pass its checks, so it was not published."""


def raw_checks(raw: DataFrame) -> dict[str, DataFrame]:
    profile = quality.raw_partition_profile(raw)
    return {
        "raw_partition_count": profile.agg(F.count(F.lit(1)).alias("partition_count")),
        "raw_partition_profile": profile,
        "raw_nested_preview": quality.raw_nested_preview(raw),
    }


def staging_checks(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    events, params, props = (t[name] for name in STAGING_TABLES)
    return {
        "stg_events_profile": quality.stg_events_profile(events),
        "stg_params_profile": quality.stg_params_profile(params),
        "stg_params_slot_audit": quality.stg_params_slot_audit(params),
        "stg_properties_profile": quality.stg_properties_profile(props),
        "stg_properties_slot_audit": quality.stg_properties_slot_audit(props),
        "stg_coverage": quality.stg_coverage(events, params, props),
    }


def core_checks(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    events, params, props = (t[name] for name in CORE_TABLES)
    return {
        "core_events_profile": quality.core_events_profile(events),
        "dedup_reconciliation": quality.dedup_reconciliation(t["stg_events"], events),
        "core_params_profile": quality.core_params_profile(params),
        "core_params_duplicates": quality.core_params_duplicates(params),
        "core_params_orphans": quality.core_params_orphans(params, events),
        "core_properties_profile": quality.core_properties_profile(props),
        "core_properties_duplicates": quality.core_properties_duplicates(props),
        "core_properties_orphans": quality.core_properties_orphans(props, events),
        "key_property_coverage": quality.key_property_coverage(props),
    }


def mart_checks(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    events, params, content = t["core_events"], t["core_event_params"], t["dim_game_content"]
    fact, daily, performance = t["fact_events"], t["daily_kpis"], t["gameplay_performance"]
    return {
        "dim_event_grain": quality.dim_event_grain(t["dim_event"]),
        "unclassified_events": quality.unclassified_events(t["dim_event"]),
        "dim_date_grain": quality.dim_date_grain(t["dim_date"]),
        "calendar_gaps": quality.calendar_gaps(t["dim_date"]),
        "unmatched_event_dates": quality.unmatched_event_dates(events, t["dim_date"]),
        "dim_user_grain": quality.dim_user_grain(t["dim_user"]),
        "dim_user_duplicates": quality.dim_user_duplicates(t["dim_user"]),
        "unmatched_event_users": quality.unmatched_event_users(events, t["dim_user"]),
        "dim_content_grain": quality.dim_content_grain(content),
        "dim_content_duplicates": quality.dim_content_duplicates(content),
        "unmatched_content": quality.unmatched_content(params, content),
        "fact_grain": quality.fact_grain(events, fact),
        "fact_duplicates": quality.fact_duplicates(fact),
        "fact_missing_keys": quality.fact_missing_keys(fact),
        "content_match_rate": quality.content_match_rate(fact),
        "daily_kpis_grain": quality.daily_kpis_grain(daily),
        "daily_kpis_reconciliation": quality.daily_kpis_reconciliation(fact, daily),
        "gameplay_grain": quality.gameplay_grain(performance),
        "gameplay_missing_content": quality.gameplay_missing_content(content, performance),
        "gameplay_reconciliation": quality.gameplay_reconciliation(fact, performance),
        "mart_inventory": quality.table_inventory({name: t[name] for name in MART_TABLES}, prefix="mart."),
        "end_to_end_reconciliation": quality.end_to_end_reconciliation(events, fact, daily),
        "release_gate": quality.release_gate(t),
    }


def keep_checks(build: Build, layer: str, checks: dict[str, DataFrame]) -> None:
    """Run every check of a layer, add the results to ``<root>/checks/<layer>``, then judge them.

    Each result row is kept as JSON with its check's name and the build's
    release id, whether the build passes or not.  ChecksFailed is raised for
    repeated keys, orphans, calendar gaps, missing keys and differences between
    layers; profiles and coverage are only kept.
    """
    rows = [df.select(F.lit(build.release).alias("release"), F.lit(name).alias("check_name"),
                      F.to_json(F.struct("*")).alias("result")) for name, df in checks.items()]
    path = f"{build.root}/checks/{layer}"
    with short_lived_shuffles(build.spark):
        reduce(DataFrame.unionByName, rows).coalesce(1).write.mode("append").parquet(path)
    mine = build.spark.read.parquet(path).where(F.col("release") == build.release)
    failed = []
    for row in mine.where(F.col("check_name").isin(*MUST_BE_ZERO, *MUST_BE_EQUAL)).collect():
        found = json.loads(row.result)
        wrong = any(found.get(c) for c in MUST_BE_ZERO.get(row.check_name, ()))
        for columns in MUST_BE_EQUAL.get(row.check_name, ()):
            wrong |= len({found.get(c) for c in columns}) > 1
        if wrong:
            failed.append(f"{row.check_name}: {row.result}")
    if failed:
        raise ChecksFailed(f"{layer} checks failed: {'; '.join(sorted(failed))}")


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """layer, table_name, row_count of each table."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(LAYER_OF[name]).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])


# --- layers -----------------------------------------------------------------------

#: Fewest events, on average, for which a date gets a staging file of its own from each task.
EVENTS_PER_FILE = 5000


def by_date(raw: DataFrame) -> DataFrame:
    """RAW with its rows together by date: as it is if each task reads enough rows of few dates, else shuffled.

    RAW files are usually written date by date.  Where they aren't, the nested rows
    are moved: an event moves once, without the id and the context that each of
    its elements gets when it is unnested.
    """
    pieces = raw.select(F.spark_partition_id().alias("task"), "event_date").groupBy("task", "event_date").count()
    mean = pieces.agg(F.avg("count")).first()[0] or 0
    return raw if mean >= EVENTS_PER_FILE else raw.repartitionByRange("event_date", "event_timestamp")


def build_staging(build: Build, raw: DataFrame, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write the three staging tables and run the RAW and staging checks."""
    w = Warehouse(by_date(raw), loaded_at)
    checks = raw_checks(raw) | staging_checks(
        {name: build.write(name, w.table(name), together=True) for name in STAGING_TABLES})
    build.dates = [str(r.event_date) for r in raw.select("event_date").distinct().collect()]
    keep_checks(build, "staging", checks)
    return checks


def build_core(build: Build) -> dict[str, DataFrame]:
    """Deduplicate the build's staging tables, across all dates, into the core tables and check them.

    Most rows go from a staging file straight to a core file of the same date.
    """
    layout = {name: LAYOUT[name][1] for name in CORE_TABLES}
    events = build.write(
        "core_events", core.core_events(build.read("stg_events"), layout["core_events"]), together=True)
    build.write("core_event_params", core.core_event_params(
        build.read("stg_event_params"), events, layout["core_event_params"]), together=True)
    build.write("core_user_properties", core.core_user_properties(
        build.read("stg_user_properties"), events, layout["core_user_properties"]), together=True)
    return check_core(build)


def check_core(build: Build) -> dict[str, DataFrame]:
    checks = core_checks({name: build.read(name) for name in STAGING_TABLES + CORE_TABLES})
    keep_checks(build, "core", checks)
    # Rows without an event id, one at most, count as a duplicate in the profile.
    without_id = build.read("core_events").where("event_id is null").count()
    profile = checks["core_events_profile"].first()
    if profile.remaining_duplicates > without_id:
        raise ChecksFailed(f"core events still hold duplicates: {profile.asDict()}")
    return checks


class _CoreBacked(Warehouse):
    """A warehouse whose core tables come from a build's files instead of RAW."""

    def __init__(self, build: Build):
        self._build = build
        self.loaded_at = None

    @property
    def spark(self) -> SparkSession:
        return self._build.spark

    @cached_property
    def core_events(self) -> DataFrame:
        return self._build.read("core_events")

    @cached_property
    def core_event_params(self) -> DataFrame:
        return self._build.read("core_event_params")

    @cached_property
    def core_user_properties(self) -> DataFrame:
        return self._build.read("core_user_properties")


def build_marts(build: Build) -> dict[str, DataFrame]:
    """Write the four dimensions, the fact and the two marts from the build's core tables, then check them."""
    w = _CoreBacked(build)
    t = {name: build.write(name, w.table(name)) for name in ("dim_event", "dim_date", "dim_user", "dim_game_content")}
    # The fact comes sorted by event time, so each of its files holds few dates.
    fact = build.write("fact_events", facts.fact_events(
        w.core_events, w.core_event_params, t["dim_event"], t["dim_user"], t["dim_game_content"]), together=True)
    # The fact already holds each event's parameters and content.
    build.write("daily_kpis", kpis.daily_kpis(fact, t["dim_date"]))
    build.write("gameplay_performance", gameplay.performance_of(
        fact.where("game_content_key is not null"), t["dim_game_content"]))
    checks = mart_checks({name: build.read(name) for name in CORE_TABLES + MART_TABLES})
    keep_checks(build, "mart", checks)
    return checks


# --- jobs -------------------------------------------------------------------------


def raw_to_staging(
    raw: DataFrame, root: str, loaded_at: dt.datetime | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the three staging tables; return their row counts and checks."""
    build = Build(raw.sparkSession, root)
    checks = build_staging(build, raw, loaded_at)
    build.publish()
    counts = count_rows({name: build.read(name) for name in STAGING_TABLES})
    return counts.select("table_name", "row_count"), checks


def staging_to_core(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the core tables built from the published staging tables, and how many rows each lost.

    The job stops if a core key is repeated or a child row has no parent event.
    """
    build = Build(spark, root)
    checks = build_core(build)
    build.publish()
    parts = []
    for before, after in zip(STAGING_TABLES, CORE_TABLES, strict=True):
        rows = build.read(before).agg(F.count(F.lit(1)).alias("staging_rows")).crossJoin(
            build.read(after).agg(F.count(F.lit(1)).alias("core_rows")))
        parts.append(rows.select(F.lit(after).alias("table_name"), "staging_rows", "core_rows",
                                 (F.col("staging_rows") - F.col("core_rows")).alias("removed_rows")))
    return reduce(DataFrame.unionByName, parts), checks


def core_to_marts(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Publish the dimensions, the fact and the marts built from the published core tables."""
    build = Build(spark, root)
    checks = build_marts(build)
    build.publish()
    return quality.table_inventory({name: build.read(name) for name in MART_TABLES}, prefix="mart."), checks


def rebuild_warehouse(
    raw: DataFrame, root: str, loaded_at: dt.datetime | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild all thirteen tables from RAW and publish them together once all checks have passed."""
    build = Build(raw.sparkSession, root)
    checks = build_staging(build, raw, loaded_at) | build_core(build) | build_marts(build)
    build.publish()
    return count_rows({name: build.read(name) for name in ALL_TABLES}), checks


# --- new dates --------------------------------------------------------------------


def _merge(build: Build, name: str, arrived: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Bring a core table up to date with new staging rows; returns how its events changed.

    Which copy survives depends on the copies alone, so the survivor so far
    and the new copies give the same row as all copies together.  Only dates
    whose rows change are written again.  The result has event_id, known (it was
    there before) and changed.
    """
    spark, before = build.spark, build.read(name)
    ids = materialize(arrived.select(F.col("event_id").alias("_id")).distinct())
    same_id = F.col("event_id").eqNullSafe(F.col("_id"))
    old = materialize(before.join(ids, same_id, "left_semi"))
    new = materialize(core.keep_first(old.unionByName(arrived), keys, order).select(before.columns))
    lost, added = materialize(old.exceptAll(new)), materialize(new.exceptAll(old))
    dates = [str(r.event_date) for r in lost.select("event_date").union(added.select("event_date")).distinct().collect()]
    if dates:
        touched = F.col("event_date").cast("string").isin(dates)
        kept = before.where(touched).join(ids, same_id, "left_anti")
        build.write(name, kept.unionByName(new.where(touched)), dates)
    changed = lost.select("event_id", F.lit(True).alias("changed")).distinct()
    known = old.select("event_id").distinct().join(
        changed.withColumnRenamed("event_id", "_id"), same_id, "left").select(
        "event_id", F.lit(True).alias("known"), F.coalesce("changed", F.lit(False)).alias("changed"))
    return ids.join(known, same_id, "left").select(
        F.col("_id").alias("event_id"), F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("changed", F.lit(False)).alias("changed"))


def advance_warehouse(raw: DataFrame, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the RAW dates that the published warehouse lacks, one after another, each as a release.

    The result equals a full rebuild with the same ``loaded_at``.  Staging gets
    the new date only; core tables are written again only for dates whose
    surviving rows change.  The marts are built from the core tables in full, as
    their keys count all players and events.  A date is recorded with its
    release, so a run that stops halfway starts again at that date.

    Returns event_date, landed_rows, new_events, replaced_events and
    trusted_events for each date added.
    """
    spark, report = raw.sparkSession, []
    held = Published(spark, root).dates
    landed = [r.event_date for r in raw.select("event_date").distinct().orderBy("event_date").collect()]
    for date in landed:
        if str(date) in held:
            continue
        build = Build(spark, root)
        day = raw.where(F.col("event_date") == F.lit(date))
        w = Warehouse(day, loaded_at)
        arrived = {}
        for name in STAGING_TABLES:
            build.write(name, w.table(name), [str(date)])
            arrived[name] = build.read(name).where(F.col("event_date") == F.lit(date))
        build.dates = [*build.dates, str(date)]
        keep_checks(build, "staging", raw_checks(day) | staging_checks({n: build.read(n) for n in STAGING_TABLES}))
        events = _merge(build, "core_events", arrived["stg_events"], *core.EVENT_RULE)
        for name, child, rule in (("core_event_params", "stg_event_params", core.PARAM_RULE),
                                  ("core_user_properties", "stg_user_properties", core.PROPERTY_RULE)):
            _merge(build, name, arrived[child].where("event_id is not null"), *rule)
        check_core(build)
        build_marts(build)
        build.publish()
        counts = events.agg(F.count_if(~F.col("known")), F.count_if("changed")).first()
        report.append((date, arrived["stg_events"].count(), *counts, build.read("core_events").count()))
    return spark.createDataFrame(
        report, "event_date date, landed_rows long, new_events long, replaced_events long, trusted_events long")
