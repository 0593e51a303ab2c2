"""Dimensions of the star schema: events, calendar, players and game content.

Event names, calendar days and content items are small sets derived by
aggregation; players grow with the data, so the player dimension is built
with one grouped aggregation and keyed without a single-partition step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics import rules
from playmetrics.functions import columns as C
from playmetrics.operators.keys import number_few, surrogate_key

DIM_EVENT_COLUMNS = [
    "event_key", "event_name", "event_group", "game_mode", "gameplay_action",
    "gameplay_outcome", "is_level_event", "is_completion_event", "is_failure_event",
]


def classify_events(names: DataFrame, name_col: str = "event_name") -> DataFrame:
    """Add group, mode, action, outcome and the three flags for each event name."""
    n = F.col(name_col)
    return names.select(
        "*",
        C.event_group(n).alias("event_group"),
        C.game_mode(n).alias("game_mode"),
        C.gameplay_action(n).alias("gameplay_action"),
        C.gameplay_outcome(n).alias("gameplay_outcome"),
        C.is_level_event(n).alias("is_level_event"),
        C.is_completion_event(n).alias("is_completion_event"),
        C.is_failure_event(n).alias("is_failure_event"),
    )


def event_names(events: DataFrame) -> DataFrame:
    """Distinct non-NULL event names (exact text) of the trusted events."""
    return events.select("event_name").where(F.col("event_name").isNotNull()).distinct()


def dim_event(events: DataFrame) -> DataFrame:
    """Event dimension: classified names keyed 1..N in binary name order."""
    classified = classify_events(event_names(events))
    return number_few(classified, [F.col("event_name").asc()], "event_key").select(
        *DIM_EVENT_COLUMNS
    )


def event_gameplay_attributes(events: DataFrame) -> DataFrame:
    """Gameplay attributes of each observed event name, as the event dimension has them."""
    return classify_events(event_names(events)).select(
        "event_name", "game_mode", "gameplay_action", "gameplay_outcome",
        "is_level_event", "is_completion_event", "is_failure_event",
    )


def date_spine(events: DataFrame) -> DataFrame:
    """Every day from the least to the greatest non-NULL event_date, inclusive.

    One global min/max aggregate (partial per task, so one row per task is
    shuffled) and a ``sequence`` expansion; no join with the events.
    """
    bounds = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )


def calendar_attributes(dates: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Calendar columns of a date column; English names, independent of locale and zone."""
    d = F.col(date_col)
    dow = F.dayofweek(d) - 1  # Sunday 0 .. Saturday 6
    return dates.select(
        C.date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).cast("int").alias("calendar_year"),
        F.quarter(d).cast("int").alias("calendar_quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.date_sub(d, (F.dayofweek(d) + 5) % 7).alias("week_start_date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.cast("int").alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_date(events: DataFrame) -> DataFrame:
    """Calendar dimension over the full event date range, gaps included."""
    return calendar_attributes(date_spine(events))


_FIRST_TOUCH = {
    "user_id": "user_id",
    "acquisition_source": "traffic_source",
    "acquisition_medium": "traffic_medium",
    "acquisition_campaign": "traffic_campaign",
    "first_install_source": "install_source",
    "first_install_store": "install_store",
    "first_app_version": "app_version",
}

_LATEST_STATE = {
    "device_category": "device_category",
    "mobile_brand_name": "mobile_brand_name",
    "mobile_model_name": "mobile_model_name",
    "mobile_marketing_name": "mobile_marketing_name",
    "operating_system": "operating_system",
    "operating_system_version": "operating_system_version",
    "device_language": "device_language",
    "is_limited_ad_tracking": "is_limited_ad_tracking",
    "time_zone_offset_seconds": "time_zone_offset_seconds",
    "continent": "continent",
    "country": "country",
    "region": "region",
    "city": "city",
    "app_id": "app_id",
    "latest_app_version": "app_version",
    "latest_install_store": "install_store",
    "latest_install_source": "install_source",
    "event_platform": "event_platform",
}

LIFETIME_COLUMNS = [
    "user_first_touch_timestamp", "user_first_touch_datetime", "first_event_datetime",
    "last_event_datetime", "first_active_date", "last_active_date", "observed_lifetime_days",
    "lifetime_event_count", "lifetime_active_days",
]


def _event_order():
    """Order of a player's rows: event time ascending with NULL last, then event id.

    As a struct it compares field by field; the leading NULL flags put NULL
    values after every real value, as the window form would.
    """
    return F.struct(
        F.col("event_datetime").isNull().alias("t_null"),
        F.col("event_datetime").alias("t"),
        F.col("event_id").isNull().alias("id_null"),
        F.col("event_id").alias("id"),
    )


def _user_aggregates(parts: set[str]) -> list:
    aggs = []
    if "lifetime" in parts:
        aggs += [
            F.min("user_first_touch_timestamp").alias("user_first_touch_timestamp"),
            F.min("event_datetime").alias("first_event_datetime"),
            F.max("event_datetime").alias("last_event_datetime"),
            F.min("event_date").alias("first_active_date"),
            F.max("event_date").alias("last_active_date"),
            F.count(F.lit(1)).alias("lifetime_event_count"),
            F.count_distinct("event_date").alias("lifetime_active_days"),
        ]
    if "first" in parts:
        first_row = F.struct(*[F.col(src).alias(dst) for dst, src in _FIRST_TOUCH.items()])
        aggs.append(F.min_by(first_row, _event_order()).alias("_first"))
    if "latest" in parts:
        latest_row = F.struct(*[F.col(src).alias(dst) for dst, src in _LATEST_STATE.items()])
        aggs.append(F.max_by(latest_row, _event_order()).alias("_latest"))
    return aggs


def _players(events: DataFrame, parts: set[str]) -> DataFrame:
    """One grouped aggregation per player for the requested attribute families."""
    grouped = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(*_user_aggregates(parts))
    )
    cols = [F.col("user_pseudo_id")]
    if "lifetime" in parts:
        cols += [
            F.col("user_first_touch_timestamp"),
            C.micros_to_datetime("user_first_touch_timestamp").alias("user_first_touch_datetime"),
            F.col("first_event_datetime"),
            F.col("last_event_datetime"),
            F.col("first_active_date"),
            F.col("last_active_date"),
            F.datediff("last_active_date", "first_active_date")
            .cast("bigint")
            .alias("observed_lifetime_days"),
            F.col("lifetime_event_count").cast("bigint").alias("lifetime_event_count"),
            F.col("lifetime_active_days").cast("bigint").alias("lifetime_active_days"),
        ]
    if "first" in parts:
        cols += [F.col(f"_first.{c}").alias(c) for c in _FIRST_TOUCH]
    if "latest" in parts:
        cols += [F.col(f"_latest.{c}").alias(c) for c in _LATEST_STATE]
    return grouped.select(*cols)


def user_lifetime(events: DataFrame) -> DataFrame:
    """Per player: first touch, first and last activity, counts and observed lifetime."""
    return _players(events, {"lifetime"})


def user_first_touch(events: DataFrame) -> DataFrame:
    """Per player: attributes of the earliest trusted row, taken as one whole row."""
    return _players(events, {"first"})


def user_latest_state(events: DataFrame) -> DataFrame:
    """Per player: device, location and app of the latest trusted row, as one whole row."""
    return _players(events, {"latest"})


DIM_USER_COLUMNS = (
    ["user_key", "user_pseudo_id", "user_id"]
    + LIFETIME_COLUMNS
    + [c for c in _FIRST_TOUCH if c != "user_id"]
    + list(_LATEST_STATE)
)


def dim_user(events: DataFrame) -> DataFrame:
    """Player dimension: lifetime, first-touch and latest-state attributes, keyed by id order.

    A single ``groupBy(user_pseudo_id)`` computes all three families (partial
    aggregation map-side, so a very active player is folded before the
    shuffle); keys come from the distributed numbering in ``keys``.
    """
    players = _players(events, {"lifetime", "first", "latest"})
    return surrogate_key(players, [F.col("user_pseudo_id").asc()], "user_key").select(
        *DIM_USER_COLUMNS
    )


GAME_CONTENT_COLUMNS = [
    "game_content_key", "game_mode", "content_id", "content_name", "level_number",
    "board_code", "content_sort_order",
]


def progressive_levels(params: DataFrame) -> DataFrame:
    """Distinct integer 'level' values on progressive level events, as content rows."""
    text = F.trim(F.col("parameter_value"))
    number = C.integer_text_to(text, "int")
    return (
        params.where(
            (F.col("parameter_name") == "level")
            & F.col("event_name").isin(rules.PROGRESSIVE_CONTENT_EVENTS)
        )
        .select(text.alias("t"), number.alias("n"))
        .where(F.col("n").isNotNull())
        .distinct()
        .select(
            F.lit("Progressive").alias("game_mode"),
            F.concat(F.lit("LEVEL_"), "t").alias("content_id"),
            F.concat(F.lit("Level "), "t").alias("content_name"),
            F.col("n").alias("level_number"),
            F.lit(None).cast("string").alias("board_code"),
            F.col("n").alias("content_sort_order"),
        )
    )


def quickplay_boards(params: DataFrame) -> DataFrame:
    """Distinct non-NULL 'board' codes on quickplay level events, as content rows."""
    code = F.upper(F.trim(F.col("parameter_value")))
    name = F.concat(F.lit("Board "), F.col("c"))
    order = F.lit(rules.OTHER_BOARD_ORDER)
    for board, (label, rank) in reversed(list(rules.BOARD_NAMES.items())):
        name = F.when(F.col("c") == board, F.lit(label)).otherwise(name)
        order = F.when(F.col("c") == board, F.lit(rank)).otherwise(order)
    return (
        params.where(
            (F.col("parameter_name") == "board")
            & F.col("event_name").isin(rules.QUICKPLAY_LEVEL_EVENTS)
            & F.col("parameter_value").isNotNull()
        )
        .select(code.alias("c"))
        .distinct()
        .select(
            F.lit("Quickplay").alias("game_mode"),
            F.concat(F.lit("BOARD_"), "c").alias("content_id"),
            name.alias("content_name"),
            F.lit(None).cast("int").alias("level_number"),
            F.col("c").alias("board_code"),
            order.cast("int").alias("content_sort_order"),
        )
    )


def dim_game_content(params: DataFrame) -> DataFrame:
    """Levels and boards seen in trusted parameters, keyed by mode, sort order and id."""
    content = progressive_levels(params).unionByName(quickplay_boards(params)).distinct()
    return number_few(
        content,
        [F.col("game_mode").asc(), F.col("content_sort_order").asc(), F.col("content_id").asc()],
        "game_content_key",
    ).select(*GAME_CONTENT_COLUMNS)
