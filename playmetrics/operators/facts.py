"""The event fact: trusted events with pivoted parameters and dimension keys.

Plan shape: core events and their parameter pivot are both hash-partitioned
on ``event_id`` (by deduplication and grouping), so their left join needs no
further exchange.  The event, calendar and content dimensions are small and
are broadcast after an exact row-count check; the player dimension grows with
the data and is joined by a shuffle unless it passes the same check, with
adaptive skew handling splitting a very active player's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics import rules
from playmetrics.functions import columns as C
from playmetrics.operators.keys import surrogate_key
from playmetrics.rules import PivotField
from playmetrics.session import sized_broadcast

_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

PIVOT_COLUMNS = ["event_id"] + [f.column for f in rules.PIVOT_SPEC]


def _convert(value: Column, field: PivotField) -> Column:
    kind = field.conversion
    if kind == "text":
        return value
    if kind in ("int", "bigint"):
        return C.integer_text_to(value, kind)
    if kind == "double":
        # Only plain numerals: a cast alone also takes "nan" and "3d".
        number = F.when(value.rlike(_NUMERAL), value.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    if kind == "decimal":
        return value.try_cast("decimal(18,4)")
    if kind == "trim_upper":
        return F.upper(F.trim(value))
    if kind == "upper":
        return F.upper(value)
    if kind == "validated":
        return C.purchase_validation(value)
    raise ValueError(f"unknown conversion {kind!r}")


def pivot_params(params: DataFrame, spec: list[PivotField] = rules.PIVOT_SPEC) -> DataFrame:
    """Long to wide: one row per event carrying any spec key, one typed column per key.

    The key filter runs before the grouping (only the pivoted keys are
    shuffled) and each column is a conditional ``max`` over the event's rows;
    the input is unique on (event_id, parameter_name), so ``max`` just picks
    the one value.
    """
    keys = [f.key for f in spec]
    value = F.col("parameter_value")
    aggs = [
        F.max(F.when(F.col("parameter_name") == f.key, _convert(value, f))).alias(f.column)
        for f in spec
    ]
    return (
        params.select("event_id", "parameter_name", "parameter_value")
        .where(F.col("parameter_name").isin(keys))
        .groupBy("event_id")
        .agg(*aggs)
    )


def content_id(name: Column, level_number: Column, board_code: Column) -> Column:
    """Content an event refers to: LEVEL_<n> in progressive, BOARD_<code> in quickplay."""
    mode = C.content_mode(name)
    return F.when(
        mode == "Progressive", F.concat(F.lit("LEVEL_"), level_number.cast("string"))
    ).when(mode == "Quickplay", F.concat(F.lit("BOARD_"), board_code))


def routed_measures(name: Column, event_value: Column, msec: Column) -> list[Column]:
    """Route ``event_value`` to the measure its event name stands for."""
    return [
        F.when(name == "ad_reward", event_value).alias("reward_steps"),
        F.when(name == "use_extra_steps", event_value).alias("extra_steps_used"),
        F.when(name == "spend_virtual_currency", event_value).alias("virtual_currency_spent"),
        (msec.cast("double") / F.lit(1000.0)).alias("engagement_time_seconds"),
    ]


def events_with_params(events: DataFrame, params: DataFrame) -> DataFrame:
    """Trusted events left-joined to their parameter pivot (no event is dropped)."""
    return events.join(pivot_params(params), "event_id", "left")


def fact_routed_measures(events: DataFrame, params: DataFrame) -> DataFrame:
    """Per trusted event: reward steps, extra steps, currency spent and engagement seconds."""
    enriched = events.select("event_id", "event_name").join(
        pivot_params(params).select("event_id", "event_value", "engagement_time_msec"),
        "event_id",
        "left",
    )
    return enriched.select(
        "event_id",
        "event_name",
        *routed_measures(
            F.col("event_name"), F.col("event_value"), F.col("engagement_time_msec")
        ),
    )


def with_content_ref(df: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return df.withColumn("_content_mode", C.content_mode(name)).withColumn(
        "_content_id", content_id(name, F.col("level_number"), F.col("board_code"))
    )


def _attach_keys(
    df: DataFrame, dim_event: DataFrame, dim_user: DataFrame, dim_content: DataFrame
) -> DataFrame:
    ev = sized_broadcast(dim_event)
    content = sized_broadcast(
        dim_content.select(
            F.col("game_mode").alias("_content_mode"),
            F.col("content_id").alias("_content_id"),
            "game_content_key",
        )
    )
    enriched = (
        with_content_ref(df)
        .join(ev, "event_name", "left")
        .join(content, ["_content_mode", "_content_id"], "left")
    )
    return attach_user_key(enriched, dim_user)


def attach_user_key(df: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Left-join the player key, keeping rows without a player spread over the shuffle.

    The join runs on (player or event id, player-is-NULL): a row without a
    player carries its own event id and a flag no dimension row has, so it
    never matches, yet those rows hash apart instead of all meeting in the
    partition of the NULL key.  A dimension within the broadcast limit is
    broadcast instead.
    """
    users = dim_user.select(
        F.col("user_pseudo_id").alias("_user_ref"), F.lit(False).alias("_no_user"), "user_key"
    )
    users = sized_broadcast(users)
    no_user = F.col("user_pseudo_id").isNull()
    ref = F.when(no_user, F.concat(F.lit("event:"), F.coalesce("event_id", F.lit("")))).otherwise(
        F.col("user_pseudo_id")
    )
    keyed = df.withColumn("_user_ref", ref).withColumn("_no_user", no_user)
    return keyed.join(users, ["_user_ref", "_no_user"], "left").drop("_user_ref", "_no_user")


def fact_order() -> list[Column]:
    """Fact key order: event time ascending with NULL last, then event id."""
    return [F.col("event_datetime").asc_nulls_last(), F.col("event_id").asc_nulls_last()]

FACT_KEY_COLUMNS = [
    "fact_event_key", "event_id", "date_key", "event_key", "user_key", "game_content_key",
]


def fact_dimension_keys(
    events: DataFrame,
    params: DataFrame,
    dim_event: DataFrame,
    dim_user: DataFrame,
    dim_content: DataFrame,
) -> DataFrame:
    """Key columns of the fact: dense time-ordered key plus the four dimension keys."""
    base = events.select(
        "event_id", "event_date", "event_datetime", "event_name", "user_pseudo_id"
    ).join(
        pivot_params(params).select("event_id", "level_number", "board_code"), "event_id", "left"
    )
    keyed = _attach_keys(
        base, dim_event.select("event_name", "event_key"), dim_user, dim_content
    ).withColumn("date_key", C.date_key("event_date"))
    numbered = surrogate_key(
        keyed.select("event_id", "date_key", "event_key", "user_key", "game_content_key",
                     "event_datetime"),
        fact_order(),
        "fact_event_key",
    )
    return numbered.select(*FACT_KEY_COLUMNS)


FACT_COLUMNS = FACT_KEY_COLUMNS + [
    "event_date", "event_timestamp", "event_datetime", "event_name", "user_pseudo_id",
    "event_group", "game_mode", "gameplay_action", "gameplay_outcome", "content_id",
    "level_number", "level_name", "board_code", "score", "gameplay_time",
    "engagement_time_msec", "engagement_time_seconds", "event_value", "reward_steps",
    "extra_steps_used", "virtual_currency_spent", "item_name", "virtual_currency_name",
    "reward_type", "ad_unit_code", "purchase_currency", "purchase_price_raw", "product_id",
    "purchase_quantity", "is_purchase_validated", "event_platform", "device_category",
    "operating_system", "operating_system_version", "mobile_brand_name", "mobile_model_name",
    "device_language", "continent", "country", "region", "city", "app_id", "app_version",
    "traffic_source", "traffic_medium", "traffic_campaign",
]


def fact_rows(
    events: DataFrame,
    params: DataFrame,
    dim_event: DataFrame,
    dim_user: DataFrame,
    dim_content: DataFrame,
) -> DataFrame:
    """The event fact without its own key: one row per trusted event, for all that needs no numbering.

    Classification comes from the event dimension (NULL for a NULL name),
    content from the pivoted level or board, context from the event itself.
    """
    enriched = events_with_params(events, params)
    keyed = _attach_keys(
        enriched,
        dim_event.select(
            "event_name", "event_key", "event_group", "game_mode", "gameplay_action",
            "gameplay_outcome",
        ),
        dim_user,
        dim_content,
    )
    return keyed.select(
        "*",
        C.date_key("event_date").alias("date_key"),
        F.col("_content_id").alias("content_id"),
        *routed_measures(
            F.col("event_name"), F.col("event_value"), F.col("engagement_time_msec")
        ),
    ).select(*[c for c in FACT_COLUMNS if c != "fact_event_key"])


def fact_events(
    events: DataFrame,
    params: DataFrame,
    dim_event: DataFrame,
    dim_user: DataFrame,
    dim_content: DataFrame,
) -> DataFrame:
    """The 52-column event fact, one row per trusted event, keyed in time order."""
    rows = fact_rows(events, params, dim_event, dim_user, dim_content)
    return surrogate_key(rows, fact_order(), "fact_event_key").select(*FACT_COLUMNS)


def content_keys(events: DataFrame, params: DataFrame, dim_content: DataFrame, *columns: str) -> DataFrame:
    """event_id, event_name, game_content_key and ``columns`` of every event, as the fact has them.

    The same left join the fact uses, without the fact's numbering and wide
    columns, for checks that only ask which events found their content.
    """
    base = events.select("event_id", "event_name", *columns).join(
        pivot_params(params).select("event_id", "level_number", "board_code"), "event_id", "left"
    )
    content = sized_broadcast(
        dim_content.select(
            F.col("game_mode").alias("_content_mode"),
            F.col("content_id").alias("_content_id"),
            "game_content_key",
        )
    )
    return with_content_ref(base).join(content, ["_content_mode", "_content_id"], "left").select(
        "event_id", "event_name", "game_content_key", *columns
    )
