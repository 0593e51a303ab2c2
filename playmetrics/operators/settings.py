"""Compare players by the game settings they were given: did they return, did they buy?"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from playmetrics.operators.dimensions import user_lifetime

#: Properties that the game hands out to players as settings.
GAME_SETTINGS = ["ad_frequency", "initial_extra_steps", "num_levels_available"]
#: Days after a player's first on which activity counts as a return.
RETURN_DAYS = (7, 13)
#: Days after a player's first up to which purchases count; players observed for less are left out.
OBSERVED_DAYS = 13


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """Chance that a chi-squared variable with ``freedom`` degrees of freedom is at least ``statistic``."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    first = 0.5 if freedom % 2 else 0.0
    terms = (math.exp((i + first) * math.log(half) - half - math.lgamma(i + first + 1)) for i in range(freedom // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if freedom % 2 else 0.0))


@F.pandas_udf(DoubleType())
def _tail(statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(s) else chi_squared_tail(s, int(n)) for s, n in zip(statistic, freedom, strict=True)],
                     dtype="float64")


def player_outcomes(events: DataFrame) -> DataFrame:
    """Per player observed long enough: whether the player returned, and whether they purchased."""
    last = events.agg(F.max("event_date").alias("last_date"))
    first = user_lifetime(events).select("user_pseudo_id", "first_active_date")
    days = events.where("user_pseudo_id is not null").groupBy("user_pseudo_id", "event_date").agg(
        F.bool_or(F.coalesce(F.col("event_name") == "in_app_purchase", F.lit(False))).alias("purchased"))
    day = F.datediff("event_date", "first_active_date")
    return (
        days.join(first, "user_pseudo_id")
        .where(F.date_add("first_active_date", OBSERVED_DAYS) <= last.scalar())
        .groupBy("user_pseudo_id")
        .agg(F.bool_or(day.between(*RETURN_DAYS)).alias("returned"),
             F.bool_or(F.col("purchased") & (day <= OBSERVED_DAYS)).alias("purchased"))
    )


def game_setting_effects(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Per setting and value: players, those who returned and purchased, and whether the value matters.

    A player counts under the first value they had.  The p-values are those of
    Pearson's chi-squared test that the outcome is independent of the value;
    NULL where all players had one value or one outcome.
    """
    given = properties.where(
        F.col("property_name").isin(GAME_SETTINGS) & F.col("property_value").isNotNull()
        & F.col("user_pseudo_id").isNotNull())
    given = given.groupBy("user_pseudo_id", "property_name").agg(
        F.min_by("property_value", F.struct("event_datetime", "event_id")).alias("property_value"))
    counts = given.join(player_outcomes(events), "user_pseudo_id").groupBy("property_name", "property_value").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("returned").alias("returned_players"), F.count_if("purchased").alias("purchasing_players"))

    # One row per value from here on.
    setting = Window.partitionBy("property_name")
    everyone, values = F.sum("players").over(setting), F.count(F.lit(1)).over(setting)
    for name, had in (("return", "returned_players"), ("purchase", "purchasing_players")):
        share = F.sum(had).over(setting) / everyone
        expected = F.col("players") * share
        # Those with and those without the outcome are off by the same number.
        off = F.pow(F.col(had) - expected, 2) / (expected * (1 - share))
        counts = counts.withColumn(f"{name}_off", F.when((share > 0) & (share < 1) & (values > 1), off))
    for name in ("return", "purchase"):
        counts = counts.withColumn(f"{name}_sum", F.sum(f"{name}_off").over(setting))
    counts = counts.withColumn("freedom", values - 1)
    return counts.select(
        "property_name", "property_value", "players", "returned_players", "purchasing_players",
        (F.lit(100.0) * F.col("returned_players") / F.col("players")).alias("return_pct"),
        (F.lit(100.0) * F.col("purchasing_players") / F.col("players")).alias("purchase_pct"),
        _tail("return_sum", "freedom").alias("return_p_value"),
        _tail("purchase_sum", "freedom").alias("purchase_p_value"))
