"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the exported tables as ``<name>.parquet`` (RAW events as
``raw_events.parquet``).  Every job reads the whole of its inputs; results
depend only on the data and the fixed load stamp, so reruns give the same
answer.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import (
    approx,
    catalog,
    difficulty,
    dimensions,
    facts,
    forecast,
    gameplay,
    history,
    kpis,
    purchases,
    quality,
    reports,
    retention,
    revenue,
    sessions,
    settings,
    sharing,
)
from playmetrics.plans import ingest
from playmetrics.plans.warehouse import Warehouse
from playmetrics.sources import shards
from playmetrics.session import scratch_path
from playmetrics.sources.raw import read_raw, read_table


def raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/raw_events.parquet"


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse over the folder's RAW events with the default load stamp."""
    return Warehouse(read_raw(spark, raw_path(data_dir)))


# --- staging and core ------------------------------------------------------------


def stg_events(spark, data_dir):
    return warehouse(spark, data_dir).stg_events


def stg_event_params(spark, data_dir):
    return warehouse(spark, data_dir).stg_event_params


def stg_user_properties(spark, data_dir):
    return warehouse(spark, data_dir).stg_user_properties


def core_events(spark, data_dir):
    return warehouse(spark, data_dir).core_events


def core_event_params(spark, data_dir):
    return warehouse(spark, data_dir).core_event_params


def core_user_properties(spark, data_dir):
    return warehouse(spark, data_dir).core_user_properties


# --- dimensions -------------------------------------------------------------------


def dim_event(spark, data_dir):
    return warehouse(spark, data_dir).dim_event


def dim_date(spark, data_dir):
    return warehouse(spark, data_dir).dim_date


def user_lifetime(spark, data_dir):
    return dimensions.user_lifetime(warehouse(spark, data_dir).core_events)


def user_first_touch(spark, data_dir):
    return dimensions.user_first_touch(warehouse(spark, data_dir).core_events)


def user_latest_state(spark, data_dir):
    return dimensions.user_latest_state(warehouse(spark, data_dir).core_events)


def dim_user(spark, data_dir):
    return warehouse(spark, data_dir).dim_user


def dim_game_content(spark, data_dir):
    return warehouse(spark, data_dir).dim_game_content


def event_gameplay_attributes(spark, data_dir):
    return dimensions.event_gameplay_attributes(warehouse(spark, data_dir).core_events)


# --- fact ---------------------------------------------------------------------------


def event_param_pivot(spark, data_dir):
    return facts.pivot_params(warehouse(spark, data_dir).core_event_params)


def fact_dimension_keys(spark, data_dir):
    return warehouse(spark, data_dir).fact_dimension_keys


def fact_events(spark, data_dir):
    return warehouse(spark, data_dir).fact_events


def fact_routed_measures(spark, data_dir):
    w = warehouse(spark, data_dir)
    return facts.fact_routed_measures(w.core_events, w.core_event_params)


# --- daily mart ---------------------------------------------------------------------


def _daily(spark, data_dir, family: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return kpis.daily_family(w.enriched_events, w.dim_date, family)


def daily_activity(spark, data_dir):
    return _daily(spark, data_dir, "activity")


def daily_engagement(spark, data_dir):
    return _daily(spark, data_dir, "engagement")


def daily_progressive(spark, data_dir):
    return _daily(spark, data_dir, "progressive")


def daily_quickplay(spark, data_dir):
    return _daily(spark, data_dir, "quickplay")


def daily_scores(spark, data_dir):
    return _daily(spark, data_dir, "scores")


def daily_economy(spark, data_dir):
    return _daily(spark, data_dir, "economy")


def daily_purchases(spark, data_dir):
    return _daily(spark, data_dir, "purchases")


def daily_kpis(spark, data_dir):
    return warehouse(spark, data_dir).daily_kpis


# --- gameplay mart --------------------------------------------------------------------


def _content(spark, data_dir, family: str) -> DataFrame:
    w = warehouse(spark, data_dir)
    return gameplay.content_family(w.core_events, w.core_event_params, w.dim_game_content, family)


def content_reach(spark, data_dir):
    return _content(spark, data_dir, "reach")


def content_actions(spark, data_dir):
    return _content(spark, data_dir, "actions")


def content_players(spark, data_dir):
    return _content(spark, data_dir, "players")


def content_difficulty(spark, data_dir):
    return _content(spark, data_dir, "difficulty")


def content_scores(spark, data_dir):
    return _content(spark, data_dir, "scores")


def content_extra_steps(spark, data_dir):
    return _content(spark, data_dir, "extra_steps")


def gameplay_performance(spark, data_dir):
    return warehouse(spark, data_dir).gameplay_performance


# --- data quality -----------------------------------------------------------------------


def raw_partition_profile(spark, data_dir):
    return quality.raw_partition_profile(read_raw(spark, raw_path(data_dir)))


def raw_nested_preview(spark, data_dir):
    return quality.raw_nested_preview(read_raw(spark, raw_path(data_dir)))


def stg_events_profile(spark, data_dir):
    return quality.stg_events_profile(warehouse(spark, data_dir).stg_events)


def stg_params_profile(spark, data_dir):
    return quality.stg_params_profile(warehouse(spark, data_dir).stg_event_params)


def stg_params_slot_audit(spark, data_dir):
    return quality.stg_params_slot_audit(warehouse(spark, data_dir).stg_event_params)


def stg_properties_profile(spark, data_dir):
    return quality.stg_properties_profile(warehouse(spark, data_dir).stg_user_properties)


def stg_properties_slot_audit(spark, data_dir):
    return quality.stg_properties_slot_audit(warehouse(spark, data_dir).stg_user_properties)


def stg_coverage(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.stg_coverage(w.stg_events, w.stg_event_params, w.stg_user_properties)


def core_events_profile(spark, data_dir):
    return quality.core_events_profile(warehouse(spark, data_dir).core_events)


def dedup_reconciliation(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.dedup_reconciliation(w.stg_events, w.core_events)


def core_params_profile(spark, data_dir):
    return quality.core_params_profile(warehouse(spark, data_dir).core_event_params)


def core_params_duplicates(spark, data_dir):
    return quality.core_params_duplicates(warehouse(spark, data_dir).core_event_params)


def core_params_orphans(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.core_params_orphans(w.core_event_params, w.core_events)


def core_properties_profile(spark, data_dir):
    return quality.core_properties_profile(warehouse(spark, data_dir).core_user_properties)


def core_properties_duplicates(spark, data_dir):
    return quality.core_properties_duplicates(warehouse(spark, data_dir).core_user_properties)


def core_properties_orphans(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.core_properties_orphans(w.core_user_properties, w.core_events)


def key_property_coverage(spark, data_dir):
    return quality.key_property_coverage(warehouse(spark, data_dir).core_user_properties)


def dim_event_grain(spark, data_dir):
    return quality.dim_event_grain(warehouse(spark, data_dir).dim_event)


def unclassified_events(spark, data_dir):
    return quality.unclassified_events(warehouse(spark, data_dir).dim_event)


def dim_date_grain(spark, data_dir):
    return quality.dim_date_grain(warehouse(spark, data_dir).dim_date)


def calendar_gaps(spark, data_dir):
    return quality.calendar_gaps(warehouse(spark, data_dir).dim_date)


def unmatched_event_dates(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.unmatched_event_dates(w.core_events, w.dim_date)


def dim_user_grain(spark, data_dir):
    return quality.dim_user_grain(warehouse(spark, data_dir).dim_user)


def dim_user_duplicates(spark, data_dir):
    return quality.dim_user_duplicates(warehouse(spark, data_dir).dim_user)


def unmatched_event_users(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.unmatched_event_users(w.core_events, w.dim_user)


def dim_content_grain(spark, data_dir):
    return quality.dim_content_grain(warehouse(spark, data_dir).dim_game_content)


def dim_content_duplicates(spark, data_dir):
    return quality.dim_content_duplicates(warehouse(spark, data_dir).dim_game_content)


def unmatched_content(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.unmatched_content(w.core_event_params, w.dim_game_content)


def fact_grain(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.fact_grain(w.core_events, w.fact_dimension_keys)


def fact_duplicates(spark, data_dir):
    return quality.fact_duplicates(warehouse(spark, data_dir).fact_rows)


def fact_missing_keys(spark, data_dir):
    return quality.fact_missing_keys(warehouse(spark, data_dir).fact_rows)


def content_match_rate(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.content_match_rate(
        facts.content_keys(w.core_events, w.core_event_params, w.dim_game_content)
    )


def daily_kpis_grain(spark, data_dir):
    return quality.daily_kpis_grain(warehouse(spark, data_dir).daily_kpis)


def daily_kpis_reconciliation(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.daily_kpis_reconciliation(w.fact_rows, w.daily_kpis)


def gameplay_grain(spark, data_dir):
    return quality.gameplay_grain(warehouse(spark, data_dir).gameplay_performance)


def gameplay_missing_content(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.gameplay_missing_content(w.dim_game_content, w.gameplay_performance)


def gameplay_reconciliation(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.gameplay_reconciliation(w.fact_rows, w.gameplay_performance)


def mart_inventory(spark, data_dir):
    w = warehouse(spark, data_dir)
    from playmetrics.plans.warehouse import MART_TABLES

    tables = {n: w.fact_rows if n == "fact_events" else w.table(n) for n in MART_TABLES}
    return quality.table_inventory(tables, prefix="mart.")


def end_to_end_reconciliation(spark, data_dir):
    w = warehouse(spark, data_dir)
    return quality.end_to_end_reconciliation(w.core_events, w.fact_rows, w.daily_kpis)


# --- reporting ---------------------------------------------------------------------------


def headline_totals(spark, data_dir):
    w = warehouse(spark, data_dir)
    return reports.headline_totals(w.core_events, w.dim_date)


def player_activity_trend(spark, data_dir):
    return reports.player_activity_trend(warehouse(spark, data_dir).daily_kpis)


def activity_by_category(spark, data_dir):
    return reports.activity_by_category(warehouse(spark, data_dir).core_events)


def content_report(spark, data_dir):
    return reports.content_report(warehouse(spark, data_dir).gameplay_performance)


def device_breakdown(spark, data_dir):
    return reports.device_breakdown(warehouse(spark, data_dir).core_events)


def geo_breakdown(spark, data_dir):
    return reports.geo_breakdown(warehouse(spark, data_dir).core_events)


def approx_daily_active_users(spark, data_dir):
    w = warehouse(spark, data_dir)
    return approx.approx_daily_active_users(w.core_events, w.dim_date)


def approx_content_players(spark, data_dir):
    w = warehouse(spark, data_dir)
    return approx.approx_content_players(
        gameplay.content_events(w.core_events, w.core_event_params, w.dim_game_content),
        w.dim_game_content,
    )


def weekly_retention_cohorts(spark, data_dir):
    return retention.weekly_retention_cohorts(warehouse(spark, data_dir).core_events)


# --- players and money -------------------------------------------------------------------


def player_sessions(spark, data_dir):
    w = warehouse(spark, data_dir)
    return sessions.player_sessions(w.core_events, w.core_event_params)


def content_funnel(spark, data_dir):
    w = warehouse(spark, data_dir)
    return sessions.content_funnel(w.core_events, w.core_event_params, w.dim_game_content)


def notification_response(spark, data_dir):
    w = warehouse(spark, data_dir)
    return sessions.notification_response(w.core_events, w.core_event_params)


def daily_revenue(spark, data_dir):
    return revenue.daily_revenue(
        read_table(spark, data_dir, "store_receipts"), read_table(spark, data_dir, "currency_rates"),
        daily_activity(spark, data_dir),
    )


def first_purchase_conversion(spark, data_dir):
    return revenue.first_purchase_conversion(warehouse(spark, data_dir).core_events)


def acquisition_value(spark, data_dir):
    return revenue.acquisition_value(
        warehouse(spark, data_dir).core_events, read_table(spark, data_dir, "store_receipts"),
        read_table(spark, data_dir, "currency_rates"))


def activity_forecast(spark, data_dir):
    return forecast.activity_forecast(warehouse(spark, data_dir).core_events)


def fair_content_difficulty(spark, data_dir):
    w = warehouse(spark, data_dir)
    return difficulty.fair_content_difficulty(w.core_events, w.core_event_params, w.dim_game_content)


def game_setting_effects(spark, data_dir):
    w = warehouse(spark, data_dir)
    return settings.game_setting_effects(w.core_events, w.core_user_properties)


def release_health(spark, data_dir):
    w = warehouse(spark, data_dir)
    return sessions.release_health(w.core_events, w.core_event_params)


def player_history(spark, data_dir):
    return history.player_history(warehouse(spark, data_dir).core_events)


def purchase_reconciliation(spark, data_dir):
    w = warehouse(spark, data_dir)
    return purchases.purchase_reconciliation(
        w.core_events, w.core_event_params, read_table(spark, data_dir, "store_receipts"))


def event_parameter_catalog(spark, data_dir):
    w = warehouse(spark, data_dir)
    return catalog.event_parameter_catalog(w.core_events, w.core_event_params)


def approx_player_overlap(spark, data_dir):
    """Answered from daily summaries, which are written first."""
    events = warehouse(spark, data_dir).core_events
    return approx.approx_player_overlap(approx.store_player_summaries(events, scratch_path(spark, "players")))


def share_events(spark, data_dir):
    """Released with a new secret, which is then forgotten: two releases can't be joined by their tokens."""
    events = warehouse(spark, data_dir).core_events
    return sharing.share_events(events, scratch_path(spark, "shared-events"), secrets.token_bytes(32))


# --- ingest ---------------------------------------------------------------------------


def discover_shards(spark, data_dir):
    return shards.discover_shards(read_table(spark, data_dir, "source_shards"))


def plan_shard_resume(spark, data_dir, overwrite: bool = False):
    """Restart decision per daily shard against the object-store listing."""
    listing = read_table(spark, data_dir, "source_shards")
    found = shards.discover_shards(listing).where(F.col("event_date").isNotNull())
    counts = shards.rows_per_date(read_raw(spark, raw_path(data_dir)), "source_rows").select(
        shards.shard_name_of(F.col("event_date")).alias("shard_name"), "source_rows"
    )
    objects = read_table(spark, data_dir, "landed_objects")
    return ingest.plan_shard_resume(found, counts, objects, overwrite).drop("dataset_id")


# --- publishing jobs (write below the session's shared checkpoint folder) --------------


def _publish_root(spark: SparkSession) -> str:
    return scratch_path(spark, "warehouse")


def raw_to_staging(spark, data_dir):
    from playmetrics.plans import warehouse as W

    counts, _ = W.raw_to_staging(read_raw(spark, raw_path(data_dir)), _publish_root(spark))
    return counts


def staging_to_core(spark, data_dir):
    from playmetrics.plans import warehouse as W

    root = _publish_root(spark)
    W.raw_to_staging(read_raw(spark, raw_path(data_dir)), root)
    return W.staging_to_core(spark, root)[0]


def core_to_marts(spark, data_dir):
    from playmetrics.plans import warehouse as W

    root = _publish_root(spark)
    W.raw_to_staging(read_raw(spark, raw_path(data_dir)), root)
    W.staging_to_core(spark, root)
    return W.core_to_marts(spark, root)[0]


def rebuild_warehouse(spark, data_dir):
    from playmetrics.plans import warehouse as W

    return W.rebuild_warehouse(read_raw(spark, raw_path(data_dir)), _publish_root(spark))[0]


def rolling_active_users(spark, data_dir):
    w = warehouse(spark, data_dir)
    return reports.rolling_active_users(w.core_events, w.dim_date)
