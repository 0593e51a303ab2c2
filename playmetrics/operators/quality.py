"""Data-quality and reconciliation checks for every layer.

Each check is a small aggregate over one or two tables and returns a tiny
DataFrame (one row, or one row per key that fails).  They are built from a
few shared transforms: profiles, duplicate keys, orphans, slot audits,
calendar gaps and cross-layer reconciliation.  Anti-joins are ``left_anti``
on the key columns, so a NULL key never matches and is counted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics import rules
from playmetrics.functions import columns as C
from playmetrics.session import BROADCAST_BYTE_LIMIT, materialize, table_bytes


def _count_distinct(c: str) -> Column:
    return F.count_distinct(F.col(c))


def _rows() -> Column:
    return F.count(F.lit(1))


def _one_row(*dfs: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (each side has exactly one row)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.crossJoin(df)
    return out


# --- RAW -------------------------------------------------------------------


def raw_partition_count(spark, table: str) -> DataFrame:
    """Number of date partitions registered for a RAW catalog table."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    return parts.agg(_rows().alias("partition_count"))


def raw_partition_profile(raw: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """Per RAW date partition: rows, distinct players, least and greatest timestamp."""
    df = raw
    if date is not None:
        df = df.where(F.col("event_date") == F.lit(str(date)).cast("date"))
    return df.groupBy("event_date").agg(
        _rows().alias("event_count"),
        _count_distinct("user_pseudo_id").alias("unique_users"),
        F.min("event_timestamp").alias("minimum_timestamp"),
        F.max("event_timestamp").alias("maximum_timestamp"),
    )


PREVIEW_COLUMNS = [
    "event_date", "event_name", "user_pseudo_id", "device_category", "operating_system",
    "country", "app_version", "traffic_source", "platform",
]


def raw_nested_preview(raw: DataFrame, day: dt.date | str | None = None, rows: int = 10):
    """Ten RAW rows of one date with nested leaves read out, sorted on every column."""
    if day is None:
        day_col = raw.agg(F.min("event_date").alias("d"))
        df = raw.join(day_col, raw["event_date"] == day_col["d"], "left_semi")
    else:
        df = raw.where(F.col("event_date") == F.lit(str(day)).cast("date"))
    projected = df.select(
        "event_date",
        "event_name",
        "user_pseudo_id",
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("geo.country").alias("country"),
        F.col("app_info.version").alias("app_version"),
        F.col("traffic_source.source").alias("traffic_source"),
        "platform",
    )
    return projected.orderBy(*C.asc_nulls_last(PREVIEW_COLUMNS)).limit(rows)


# --- profiles ----------------------------------------------------------------


def events_profile(events: DataFrame, layer: str) -> DataFrame:
    """Rows, distinct ids, surplus rows, dates, first and last date, players."""
    rows_name, extra_name = (
        ("staging_rows", "extra_duplicate_rows") if layer == "staging"
        else ("core_rows", "remaining_duplicates")
    )
    agg = events.agg(
        _rows().alias(rows_name),
        _count_distinct("event_id").alias("distinct_event_ids"),
        _count_distinct("event_date").alias("loaded_dates"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        _count_distinct("user_pseudo_id").alias("unique_users"),
    )
    return agg.select(
        rows_name,
        "distinct_event_ids",
        (F.col(rows_name) - F.col("distinct_event_ids")).alias(extra_name),
        "loaded_dates", "first_date", "last_date", "unique_users",
    )


def stg_events_profile(stg: DataFrame) -> DataFrame:
    return events_profile(stg, "staging")


def core_events_profile(core: DataFrame) -> DataFrame:
    return events_profile(core, "core")


def _child_profile(df: DataFrame, spec: list[tuple[str, str | None]]) -> DataFrame:
    return df.agg(
        *[
            (_rows() if src is None else _count_distinct(src)).alias(name)
            for name, src in spec
        ]
    )


def stg_params_profile(params: DataFrame) -> DataFrame:
    return _child_profile(params, [
        ("parameter_rows", None), ("events_with_parameters", "event_id"),
        ("distinct_parameters", "parameter_name"), ("loaded_dates", "event_date"),
        ("unique_users", "user_pseudo_id"),
    ])


def stg_properties_profile(props: DataFrame) -> DataFrame:
    return _child_profile(props, [
        ("property_rows", None), ("events_with_properties", "event_id"),
        ("distinct_properties", "property_name"), ("loaded_dates", "event_date"),
        ("unique_users", "user_pseudo_id"),
    ])


def core_params_profile(params: DataFrame) -> DataFrame:
    return _child_profile(params, [
        ("core_parameter_rows", None), ("events_with_parameters", "event_id"),
        ("parameter_names", "parameter_name"), ("loaded_dates", "event_date"),
    ])


def core_properties_profile(props: DataFrame) -> DataFrame:
    return _child_profile(props, [
        ("core_property_rows", None), ("events_with_properties", "event_id"),
        ("users_with_properties", "user_pseudo_id"), ("property_names", "property_name"),
        ("loaded_dates", "event_date"),
    ])


_SLOTS = ["string_value", "int_value", "float_value", "double_value"]


def slot_audit(df: DataFrame, prefix: str) -> DataFrame:
    """Rows with no typed value, and rows with more than one (0 on empty input)."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in _SLOTS), F.lit(0))
    return df.agg(
        F.count_if(filled == 0).alias(f"{prefix}_without_value"),
        F.count_if(filled > 1).alias(f"{prefix}_with_multiple_typed_values"),
    )


def stg_params_slot_audit(params: DataFrame) -> DataFrame:
    return slot_audit(params, "parameters")


def stg_properties_slot_audit(props: DataFrame) -> DataFrame:
    return slot_audit(props, "properties")


def stg_coverage(stg: DataFrame, params: DataFrame, props: DataFrame) -> DataFrame:
    """Distinct event ids covered by each staging table."""
    return _one_row(
        stg.agg(_count_distinct("event_id").alias("distinct_staged_events")),
        params.agg(_count_distinct("event_id").alias("events_with_parameters")),
        props.agg(_count_distinct("event_id").alias("events_with_properties")),
    )


def dedup_reconciliation(stg: DataFrame, core: DataFrame) -> DataFrame:
    """Staging rows, core rows and the rows deduplication removed."""
    both = _one_row(
        stg.agg(_rows().alias("staging_rows")), core.agg(_rows().alias("core_rows"))
    )
    return both.select(
        "staging_rows", "core_rows", (F.col("staging_rows") - F.col("core_rows")).alias(
            "rows_removed"
        )
    )


# --- keys and references -------------------------------------------------------


def key_duplicates(df: DataFrame, keys: list[str], keys_name: str, rows_name: str) -> DataFrame:
    """Keys with more than one row and the surplus rows they hold (0 and 0 when unique).

    Repeated keys have repeated hashes, so the keys themselves are only moved where a
    hash is found twice; a hash is much shorter than an event id with a name.
    """
    key_hash = F.xxhash64(*keys)
    hashes = df.groupBy(key_hash.alias("_hash")).agg(_rows().alias("n")).where(F.col("n") > 1)
    repeated = materialize(hashes.select("_hash"))
    if table_bytes(repeated) <= BROADCAST_BYTE_LIMIT:
        df = df.withColumn("_hash", key_hash).join(F.broadcast(repeated), "_hash", "left_semi")
    per_key = df.groupBy(*keys).agg(_rows().alias("n")).where(F.col("n") > 1)
    return per_key.agg(
        _rows().alias(keys_name),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias(rows_name),
    )


def core_params_duplicates(params: DataFrame) -> DataFrame:
    return key_duplicates(params, ["event_id", "parameter_name"], "duplicated_parameter_keys",
                          "extra_parameter_rows")


def core_properties_duplicates(props: DataFrame) -> DataFrame:
    return key_duplicates(props, ["event_id", "property_name"], "duplicated_property_keys",
                          "extra_property_rows")


def orphans(children: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Child rows whose event id matches no event (a NULL id never matches).

    An event's rows are counted where they lie before its id is looked for.
    """
    per_event = children.groupBy("event_id").agg(_rows().alias("n"))
    missing = per_event.join(events.select("event_id"), "event_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(name))


def core_params_orphans(params: DataFrame, events: DataFrame) -> DataFrame:
    return orphans(params, events, "orphan_parameter_rows")


def core_properties_orphans(props: DataFrame, events: DataFrame) -> DataFrame:
    return orphans(props, events, "orphan_property_rows")


def key_property_coverage(props: DataFrame, names: list[str] = rules.KEY_USER_PROPERTIES):
    """Rows and players for each key user property present, in name order."""
    return (
        props.where(F.col("property_name").isin(names))
        .groupBy("property_name")
        .agg(
            _rows().alias("property_rows"),
            _count_distinct("user_pseudo_id").alias("users_with_property"),
        )
        .orderBy("property_name")
    )


def listed_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key value with more than one row, and how many rows it has."""
    return df.groupBy(*keys).agg(_rows().alias("copies")).where(F.col("copies") > 1)


def unmatched(left: DataFrame, right: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Distinct ``keys`` values of ``left`` that match no row of ``right``."""
    values = left.select(*keys).distinct()
    return values.join(right.select(*keys), keys, "left_anti").agg(_rows().alias(name))


# --- dimensions ----------------------------------------------------------------


def dim_event_grain(dim_event: DataFrame) -> DataFrame:
    return dim_event.agg(
        _rows().alias("dimension_rows"),
        _count_distinct("event_key").alias("distinct_event_keys"),
        _count_distinct("event_name").alias("distinct_event_names"),
    )


def unclassified_events(dim_event: DataFrame) -> DataFrame:
    """Event-dimension rows outside the known taxonomy (group 'Other')."""
    return dim_event.where(F.col("event_group") == rules.OTHER_GROUP)


def dim_date_grain(dim_date: DataFrame) -> DataFrame:
    return dim_date.agg(
        _rows().alias("date_rows"),
        _count_distinct("date_key").alias("distinct_date_keys"),
        _count_distinct("calendar_date").alias("distinct_dates"),
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
    )


def calendar_gaps(dim_date: DataFrame) -> DataFrame:
    """Adjacent calendar dates that are not exactly one day apart.

    The calendar holds one row per day, so its single ordered window is
    bounded by the length of the date range, not by the event volume.
    """
    prev = F.lag("calendar_date").over(Window.orderBy("calendar_date"))
    steps = dim_date.select(F.datediff("calendar_date", prev).alias("step"))
    return steps.agg(F.count_if(F.col("step") != 1).alias("missing_calendar_dates"))


def unmatched_event_dates(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = events.select("event_date").distinct()
    cal = dim_date.select(F.col("calendar_date").alias("event_date"))
    return dates.join(cal, "event_date", "left_anti").agg(_rows().alias("unmatched_event_dates"))


def dim_user_grain(dim_user: DataFrame) -> DataFrame:
    return dim_user.agg(
        _rows().alias("dimension_rows"),
        _count_distinct("user_key").alias("distinct_user_keys"),
        _count_distinct("user_pseudo_id").alias("distinct_users"),
        F.min("first_active_date").alias("earliest_first_activity"),
        F.max("last_active_date").alias("latest_activity"),
    )


def dim_user_duplicates(dim_user: DataFrame) -> DataFrame:
    return listed_duplicates(dim_user, ["user_pseudo_id"])


def unmatched_event_users(events: DataFrame, dim_user: DataFrame) -> DataFrame:
    players = events.select("user_pseudo_id").where(F.col("user_pseudo_id").isNotNull())
    return unmatched(players, dim_user, ["user_pseudo_id"], "unmatched_event_users")


def dim_content_grain(dim_content: DataFrame) -> DataFrame:
    return dim_content.agg(
        _rows().alias("dimension_rows"),
        _count_distinct("game_content_key").alias("distinct_keys"),
        _count_distinct("content_id").alias("distinct_content_ids"),
    )


def dim_content_duplicates(dim_content: DataFrame) -> DataFrame:
    return listed_duplicates(dim_content, ["game_mode", "content_id"])


def unmatched_content(params: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Distinct source level and board values that have no content row.

    Unlike the dimension build there is no value filter here, so NULL values
    and non-integer levels ('LEVEL_bonus') are counted.
    """
    name = F.col("event_name")
    key = F.col("parameter_name")
    value = F.trim(F.col("parameter_value"))
    level = (key == "level") & name.isin(rules.PROGRESSIVE_CONTENT_EVENTS)
    board = (key == "board") & name.isin(rules.QUICKPLAY_LEVEL_EVENTS)
    source = params.where(level | board).select(
        F.when(level, F.lit("Progressive")).otherwise(F.lit("Quickplay")).alias("game_mode"),
        F.when(level, F.concat(F.lit("LEVEL_"), value))
        .otherwise(F.concat(F.lit("BOARD_"), F.upper(value)))
        .alias("content_id"),
    )
    return unmatched(source, dim_content, ["game_mode", "content_id"], "unmatched_content_values")


# --- fact and marts --------------------------------------------------------------


def fact_grain(events: DataFrame, fact: DataFrame) -> DataFrame:
    return _one_row(
        events.agg(_rows().alias("core_event_rows")),
        fact.agg(
            _rows().alias("fact_event_rows"),
            _count_distinct("event_id").alias("distinct_event_ids"),
            _count_distinct("fact_event_key").alias("distinct_fact_keys"),
        ),
    )


def fact_duplicates(fact: DataFrame, top: int = 20) -> DataFrame:
    """Up to ``top`` event ids with more than one fact row, most copies first."""
    dups = listed_duplicates(fact.where(F.col("event_id").isNotNull()), ["event_id"])
    return dups.orderBy(F.col("copies").desc(), F.col("event_id").asc()).limit(top)


def fact_missing_keys(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_if(F.col("date_key").isNull()).alias("missing_date_keys"),
        F.count_if(F.col("event_key").isNull()).alias("missing_event_keys"),
        F.count_if(F.col("user_pseudo_id").isNotNull() & F.col("user_key").isNull()).alias(
            "missing_user_keys"
        ),
    )


def half_up_pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half up to ``digits`` places, in exact integer arithmetic."""
    scale = 10**digits
    num = part.cast("decimal(38,0)") * F.lit(200 * scale) + whole.cast("decimal(38,0)")
    den = whole.cast("decimal(38,0)") * F.lit(2)
    return F.when(whole != 0, F.call_function("div", num, den).cast("double") / F.lit(float(scale)))


def content_match_rate(fact: DataFrame) -> DataFrame:
    """Per mode and level event name: rows, rows without content and that share in percent."""
    mode = C.content_mode(F.col("event_name"))
    rows = fact.select(mode.alias("game_mode"), "event_name", "game_content_key").where(
        F.col("game_mode").isNotNull() & F.col("event_name").like("level%")
    )
    agg = rows.groupBy("game_mode", "event_name").agg(
        _rows().alias("event_count"),
        F.count_if(F.col("game_content_key").isNull()).alias("missing_content_count"),
    )
    return agg.select(
        "game_mode", "event_name", "event_count", "missing_content_count",
        half_up_pct(F.col("missing_content_count"), F.col("event_count")).alias(
            "missing_content_pct"
        ),
    ).orderBy("game_mode", "event_name")


def daily_kpis_grain(daily: DataFrame) -> DataFrame:
    return daily.agg(
        _rows().alias("daily_rows"),
        _count_distinct("date_key").alias("distinct_date_keys"),
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
    )


def daily_kpis_reconciliation(fact: DataFrame, daily: DataFrame) -> DataFrame:
    name = F.col("event_name")
    f = fact.agg(
        _rows().alias("fact_total_events"),
        F.count_if(name == "level_complete").alias("fact_progressive_completions"),
        F.count_if(name == "level_complete_quickplay").alias("fact_quickplay_completions"),
    )
    k = daily.agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias("kpi_total_events"),
        F.coalesce(F.sum("progressive_completions"), F.lit(0)).cast("bigint").alias(
            "kpi_progressive_completions"
        ),
        F.coalesce(F.sum("quickplay_completions"), F.lit(0)).cast("bigint").alias(
            "kpi_quickplay_completions"
        ),
    )
    return _one_row(f, k).select(
        "fact_total_events", "kpi_total_events", "fact_progressive_completions",
        "kpi_progressive_completions", "fact_quickplay_completions", "kpi_quickplay_completions",
    )


def gameplay_grain(perf: DataFrame) -> DataFrame:
    return perf.agg(
        _rows().alias("performance_rows"),
        _count_distinct("game_content_key").alias("distinct_content_keys"),
        _count_distinct("content_id").alias("distinct_content_ids"),
    )


def gameplay_missing_content(dim_content: DataFrame, perf: DataFrame) -> DataFrame:
    return dim_content.select("game_content_key", "game_mode", "content_id").join(
        perf.select("game_content_key"), "game_content_key", "left_anti"
    )


def gameplay_reconciliation(fact: DataFrame, perf: DataFrame) -> DataFrame:
    """Per mode in the mart: its starts and completions against the fact's rows with content."""
    mart = perf.groupBy("game_mode").agg(
        F.sum("starts").cast("bigint").alias("mart_starts"),
        F.sum("completions").cast("bigint").alias("mart_completions"),
    )
    name = F.col("event_name")
    rows = fact.where(F.col("game_content_key").isNotNull()).select(
        C.content_mode(name).alias("game_mode"), "event_name"
    )
    fact_side = rows.groupBy("game_mode").agg(
        F.count_if(name.isin("level_start", "level_start_quickplay")).alias("fact_starts"),
        F.count_if(name.isin("level_complete", "level_complete_quickplay")).alias(
            "fact_completions"
        ),
    )
    joined = mart.join(fact_side, "game_mode", "left")
    return joined.select(
        "game_mode",
        "mart_starts",
        F.coalesce("fact_starts", F.lit(0)).cast("bigint").alias("fact_starts"),
        "mart_completions",
        F.coalesce("fact_completions", F.lit(0)).cast("bigint").alias("fact_completions"),
    ).orderBy("game_mode")


def table_inventory(tables: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """(table_name, row_count) for each named table, in name order."""
    parts = [
        df.agg(_rows().alias("row_count")).select(
            F.lit(prefix + name).alias("table_name"), "row_count"
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def end_to_end_reconciliation(events: DataFrame, fact: DataFrame, daily: DataFrame):
    return _one_row(
        events.agg(_rows().alias("core_event_rows")),
        fact.agg(_rows().alias("fact_event_rows")),
        daily.agg(
            F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias(
                "daily_kpi_event_rows"
            )
        ),
    )


def release_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """check_name, failures, passed: the checks that tables must pass before anyone uses them.

    ``tables`` holds the core tables, dimensions, fact and marts by name.
    Failures are surplus rows, orphans, gaps, unmatched keys or rows of
    difference; a check passes without any.
    """
    t = tables
    events, content, performance = t["core_events"], t["dim_game_content"], t["gameplay_performance"]
    core_rows = F.col("core_event_rows")
    differ = F.abs(F.col("fact_event_rows") - core_rows) + F.abs(F.col("daily_kpi_event_rows") - core_rows)
    found = {
        "core_params_duplicates": core_params_duplicates(t["core_event_params"]).select("extra_parameter_rows"),
        "core_params_orphans": core_params_orphans(t["core_event_params"], events),
        "core_properties_duplicates": core_properties_duplicates(t["core_user_properties"]).select(
            "extra_property_rows"),
        "core_properties_orphans": core_properties_orphans(t["core_user_properties"], events),
        "calendar_gaps": calendar_gaps(t["dim_date"]),
        "unmatched_event_dates": unmatched_event_dates(events, t["dim_date"]),
        "dim_user_duplicates": dim_user_duplicates(t["dim_user"]).agg(_rows()),
        "unmatched_event_users": unmatched_event_users(events, t["dim_user"]),
        "dim_content_duplicates": dim_content_duplicates(content).agg(_rows()),
        "gameplay_missing_content": gameplay_missing_content(content, performance).agg(_rows()),
        "end_to_end_reconciliation": end_to_end_reconciliation(events, t["fact_events"], t["daily_kpis"]).select(differ),
    }
    rows = [df.toDF("failures").select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))
            for name, df in found.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)
