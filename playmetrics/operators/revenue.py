"""Money: store receipts valued in US dollars, and how players turn into payers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import columns as C
from playmetrics.operators.dimensions import user_first_touch, user_lifetime
from playmetrics.operators.retention import week_start
from playmetrics.session import sized_broadcast

USD = "decimal(38,2)"


def valued_receipts(receipts: DataFrame, rates: DataFrame) -> DataFrame:
    """Receipts with ``charge_date`` and ``usd``, at the latest quote up to that date.

    Of several quotes of a day the one with the greatest id holds.  ``usd`` is
    rounded half away from zero to cents, and NULL without a quote.
    """
    daily = rates.groupBy(F.col("currency").alias("_currency"), F.col("quote_date").alias("_from")).agg(
        F.max_by("usd_micros_per_unit", "quote_id").alias("_rate"))
    until = F.lead("_from").over(Window.partitionBy("_currency").orderBy("_from"))
    quotes = sized_broadcast(daily.withColumn("_until", until))
    charged = receipts.withColumn("charge_date", C.micros_to_datetime("charged_timestamp").cast("date"))
    day = F.col("charge_date")
    priced = charged.join(quotes, (F.col("currency") == F.col("_currency")) & (day >= F.col("_from")) & (
        F.col("_until").isNull() | (day < F.col("_until"))), "left")
    product = F.col("amount_micros").cast("decimal(19,0)") * F.col("_rate").cast("decimal(19,0)")
    cents = F.call_function("div", F.abs(product) + F.lit(5 * 10**9), F.lit(10**10)) * F.signum(product).cast("bigint")
    usd = (cents.cast("decimal(20,0)") * F.expr("0.01BD")).cast(USD)
    return priced.withColumn("usd", usd).select(*receipts.columns, "charge_date", "usd")


def daily_revenue(receipts: DataFrame, rates: DataFrame, daily_activity: DataFrame) -> DataFrame:
    """Per day: charges, refunds at the rate of the charge, payers and net revenue per active player.

    Days of ``daily_activity`` (calendar_date, daily_active_users) and all days
    with a charge or refund.
    """
    valued = valued_receipts(receipts, rates)
    charges = valued.groupBy(F.col("charge_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("usd").isNull()).alias("unvalued_receipts"),
        F.sum("usd").alias("gross_usd"), F.count_distinct("user_pseudo_id").alias("paying_players"))
    refunds = valued.where("refunded_timestamp is not null").groupBy(
        C.micros_to_datetime("refunded_timestamp").cast("date").alias("calendar_date")
    ).agg(F.sum("usd").alias("refunded_usd"))
    days = daily_activity.select("calendar_date", "daily_active_users").join(
        charges, "calendar_date", "full").join(refunds, "calendar_date", "full")
    gross, refunded = (F.coalesce(c, F.lit(0)).cast(USD) for c in ("gross_usd", "refunded_usd"))
    net = (gross - refunded).cast(USD)
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("receipts", "unvalued_receipts", "paying_players")}
    return days.select(
        "calendar_date", count["receipts"], count["unvalued_receipts"], gross.alias("gross_usd"),
        refunded.alias("refunded_usd"), net.alias("net_usd"), count["paying_players"],
        C.safe_ratio(net, "daily_active_users").alias("net_usd_per_active_player"))


def acquired_players(events: DataFrame) -> DataFrame:
    """Per player: acquisition source and medium, and the first active date."""
    return user_first_touch(events).select("user_pseudo_id", "acquisition_source", "acquisition_medium").join(
        user_lifetime(events).select("user_pseudo_id", "first_active_date"), "user_pseudo_id")


def acquisition_value(events: DataFrame, receipts: DataFrame, rates: DataFrame) -> DataFrame:
    """Per cohort week and acquisition channel: players, payers and revenue per player in 7 and 30 days.

    Receipts without a value and refunded ones don't count.  A cohort's revenue
    is NULL until its last player's days are over.
    """
    paid = valued_receipts(receipts, rates).where("usd is not null and refunded_timestamp is null")
    # Summed up by day first, so a player's many receipts are a few rows in the join.
    paid = paid.groupBy("user_pseudo_id", "charge_date").agg(F.sum("usd").alias("usd"))
    players = acquired_players(events)
    after = F.datediff("charge_date", "first_active_date")
    spent = players.join(paid, "user_pseudo_id").groupBy("user_pseudo_id").agg(
        *[F.sum(F.when(after < n, F.col("usd"))).alias(f"usd_{n}") for n in (7, 30)])
    cohorts = players.join(spent.withColumn("paid", F.lit(True)), "user_pseudo_id", "left").groupBy(
        week_start("first_active_date").alias("cohort_week"), "acquisition_source", "acquisition_medium",
    ).agg(F.count(F.lit(1)).alias("players"), F.count("paid").alias("paying_players"),
          *[F.coalesce(F.sum(f"usd_{n}"), F.lit(0)).alias(f"usd_{n}") for n in (7, 30)])
    last = events.agg(F.max("event_date").alias("last_date"))

    def per_player(n: int) -> Column:
        over = F.date_add("cohort_week", 6 + n - 1) <= F.col("last_date")
        return F.when(over, C.safe_ratio(f"usd_{n}", "players")).alias(f"usd_per_player_{n}d")

    return cohorts.crossJoin(F.broadcast(last)).select(
        "cohort_week", "acquisition_source", "acquisition_medium", "players", "paying_players",
        per_player(7), per_player(30))


def first_purchase_conversion(events: DataFrame) -> DataFrame:
    """Per acquisition source and medium: players, payers, and days from first activity to first purchase."""
    players = acquired_players(events)
    bought = events.where("event_name = 'in_app_purchase' and user_pseudo_id is not null").groupBy(
        "user_pseudo_id").agg(F.min("event_date").alias("first_purchase"))
    days = F.datediff("first_purchase", "first_active_date")
    return players.join(bought, "user_pseudo_id", "left").groupBy("acquisition_source", "acquisition_medium").agg(
        F.count(F.lit(1)).alias("players"), F.count("first_purchase").alias("purchasing_players"),
        F.avg(days).alias("average_days"), F.median(days).alias("median_days"),
    ).select(
        "acquisition_source", "acquisition_medium", "players", "purchasing_players",
        C.safe_ratio("purchasing_players", "players", 100.0).alias("conversion_pct"), "average_days", "median_days")
