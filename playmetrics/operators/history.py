"""What a player's app, device and place were at any time, as periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["app_version", "operating_system_version", "mobile_model_name", "country"]


def player_history(events: DataFrame) -> DataFrame:
    """One row per player and period in which STATE stayed the same, numbered from 1.

    A state that comes back starts a new period; NULL is a value like others.
    Events without a player or a time are left out.  Events are first folded
    to runs within a day, so the rows of a device that sends a large share of
    all events are sorted in many tasks, and only its runs meet in one.
    """
    timed = events.where("user_pseudo_id is not null and event_datetime is not null").select(
        "user_pseudo_id", F.col("event_datetime").cast("date").alias("day"), "event_datetime", "event_id",
        F.struct(*STATE).alias("state"))
    in_day = Window.partitionBy("user_pseudo_id", "day").orderBy("event_datetime", "event_id")
    changed = ~F.col("state").eqNullSafe(F.col("before"))
    runs = timed.withColumn("before", F.lag("state").over(in_day)).withColumn(
        "run", F.count_if(changed).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy("user_pseudo_id", "day", "run").agg(
        F.min("event_datetime").alias("start"), F.first("state").alias("state"), F.count(F.lit(1)).alias("n"))
    in_life = Window.partitionBy("user_pseudo_id").orderBy("day", "run")
    periods = runs.withColumn("before", F.lag("state").over(in_life)).withColumn(
        "period_number", F.count_if(changed).over(in_life.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy("user_pseudo_id", "period_number").agg(
        F.min("start").alias("valid_from"), F.first("state").alias("state"), F.sum("n").alias("events"))
    until = F.lead("valid_from").over(Window.partitionBy("user_pseudo_id").orderBy("period_number"))
    return periods.select("user_pseudo_id", "period_number", "valid_from", until.alias("valid_to"), "state.*", "events")
