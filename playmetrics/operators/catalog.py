"""A catalogue of the parameters that events carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics import rules

#: Output column and typed slot that it counts.
_TYPES = {"string_events": "string_value", "integer_events": "int_value",
          "float_events": "float_value", "double_events": "double_value"}


def event_parameter_catalog(events: DataFrame, params: DataFrame) -> DataFrame:
    """Per event name and parameter: events, coverage, types, distinct values, dates.

    ``in_fact`` tells whether the event fact has the parameter as a column.
    """
    slots = [F.col(c) for c in _TYPES.values()]
    found = params.groupBy("event_name", "parameter_name").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count(slot).alias(name) for name, slot in _TYPES.items()],
        F.count_if(F.coalesce(*[s.cast("string") for s in slots]).isNull()).alias("empty_events"),
        F.count_distinct("parameter_value").alias("distinct_values"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
    named = events.groupBy(F.col("event_name").alias("_name")).agg(F.count(F.lit(1)).alias("_events"))
    read = F.col("parameter_name").isin([field.key for field in rules.PIVOT_SPEC])
    return found.join(named, F.col("event_name").eqNullSafe(F.col("_name")), "left").select(
        "event_name", "parameter_name", "events", (100.0 * F.col("events") / F.col("_events")).alias("coverage_pct"),
        *_TYPES, "empty_events", "distinct_values", "first_date", "last_date",
        F.coalesce(read, F.lit(False)).alias("in_fact"))
