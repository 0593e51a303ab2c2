"""CORE layer: deduplicate staging rows into trusted tables.

Deduplication keeps the first row of each key under a total order.  Most keys
have a single row, which needs no comparison; so a first pass finds the repeated
keys from their hashes alone, and only rows of these keys are shuffled.  They go
through ``row_number() == 1`` over a window; Spark plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so every map task already
cuts each key down to one candidate row before anything moves.  A key that
holds a large share of the rows (the NULL event id, a replayed event) is thus
reduced map-side and cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.session import BROADCAST_BYTE_LIMIT, materialize, table_bytes

#: Size of the array that marks repeated keys: 4 MB.
MOST_BITS = 1 << 25

#: Key and order of the rows that survive in each core table.
EVENT_RULE = (["event_id"], ["country", "loaded_at"])
PARAM_RULE = (["event_id", "parameter_name"], ["loaded_at", "parameter_value"])
PROPERTY_RULE = (["event_id", "property_name"], ["loaded_at", "property_value"])


def keep_first(df: DataFrame, keys: list[str], order: list[str], layout: list[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` and then every other column.

    Every column sorts ascending with NULLs last, so the survivor is fully
    determined by the data and does not depend on arrival order or
    partitioning.  NULL keys form their own group.

    Rows whose first key column has no repeated key stay where they are.  Equal
    keys mark the same bit, so different keys that share a bit are compared
    without need but never merged.

    With ``layout``, the survivors of repeated keys are range-partitioned by these
    columns; so the result lies together by them if ``df`` does.
    """
    marked = _repeated(df, keys)
    single, copies = df.where(~marked), df.where(marked)
    first = _first_by_window(copies, keys, order)
    return single.unionByName(first.repartitionByRange(*layout) if layout else first)


def _repeated(df: DataFrame, keys: list[str]) -> Column:
    """True for all rows whose first key column belongs to a repeated key, and for few others.

    The hashes of repeated keys become the bits of one array of at most
    ``MOST_BITS``, however many there are.
    """
    key_hash = F.xxhash64(keys[0])
    repeated = materialize(
        df.groupBy(key_hash.alias("hash"), *[F.xxhash64(k).alias(f"_{k}") for k in keys[1:]])
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("hash").distinct())
    bits = min(MOST_BITS, 1 << (64 * repeated.count() + 63).bit_length())
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    marks = repeated.select(
        F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63L as int))").alias("mark"))
    blank = df.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mark"))
    words = marks.unionByName(blank).groupBy("word").agg(F.bit_or("mark").alias("mark"))
    in_order = F.array_sort(F.collect_list(F.struct("word", "mark")))
    array = materialize(words.agg(F.transform(in_order, lambda w: w["mark"]).alias("marks")))
    place = key_hash.bitwiseAND(F.lit(bits - 1))
    word = F.get(array.scalar(), F.shiftright(place, 6).cast("int"))
    return F.bit_get(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1


def _first_by_window(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    tie_break = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + tie_break])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def core_events(stg: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """One trusted row per event id across all dates, least country first (NULLs last).

    Copies in other date partitions collapse too, and all rows with a NULL
    id (no timestamp) collapse into a single row.
    """
    return keep_first(stg, *EVENT_RULE, layout).select(*stg.columns)


def _trusted_children(
    stg_children: DataFrame, events: DataFrame, rule: tuple[list[str], list[str]], layout: list[str] | None
) -> DataFrame:
    # NULL ids never match; dropping them before the join keeps the rows of
    # every timestamp-less event from meeting in one shuffle partition.
    parents = events.select("event_id").where(F.col("event_id").isNotNull())
    children = stg_children.where(F.col("event_id").isNotNull())
    first = keep_first(children, *rule, layout).select(*stg_children.columns)
    # Whether a row is trusted depends on its event alone, and few events are
    # missing; looking for their ids leaves the rows themselves where they are.
    missing = materialize(children.select("event_id").distinct().join(parents, "event_id", "left_anti"))
    size = table_bytes(missing)
    if not size:
        return first
    if size > BROADCAST_BYTE_LIMIT:
        known = first.join(parents, "event_id", "left_semi").select(*stg_children.columns)
        return known.repartitionByRange(*layout) if layout else known
    return first.join(F.broadcast(missing), "event_id", "left_anti").select(*stg_children.columns)


def core_event_params(stg_params: DataFrame, events: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """Parameters of trusted events, one per (event id, name), merged across copies."""
    return _trusted_children(stg_params, events, PARAM_RULE, layout)


def core_user_properties(stg_props: DataFrame, events: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """User-property snapshots of trusted events, one per (event id, property name)."""
    return _trusted_children(stg_props, events, PROPERTY_RULE, layout)
