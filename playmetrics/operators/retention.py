"""Weekly retention cohorts from trusted events.

One ``groupBy(player)`` collects the set of ISO weeks each player was active
in (bounded by the number of weeks in the data, built map-side by partial
aggregation); the cohort is the least of them.  Exploding the set and
counting per (cohort, offset) needs no join back to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def week_start(d) -> F.Column:
    """Monday starting the ISO week of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Per (cohort week, week offset): cohort size, retained players and retention in percent."""
    weeks = (
        events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.collect_set(week_start("event_date")).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    offsets = weeks.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    )
    counted = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("retained_players")
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("retained_players"))).over(
        Window.partitionBy("cohort_week")
    )
    return counted.select(
        "cohort_week",
        "week_offset",
        size.cast("bigint").alias("cohort_size"),
        F.col("retained_players").cast("bigint").alias("retained_players"),
    ).select(
        "cohort_week", "week_offset", "cohort_size", "retained_players",
        (F.lit(100.0) * F.col("retained_players") / F.col("cohort_size")).alias("retention_pct"),
    )
