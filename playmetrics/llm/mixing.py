"""Interleave document sources by target weights with a proportionally fair schedule.

Each source is cut into blocks of ``block_rows`` rows, and each slot of
the schedule takes one block.  The ideal mixture gives every source its exact
weight at any time; when a source runs out, the others share its part in their
old proportions.  A block may come once the ideal mixture has begun it, and
each slot goes to the one of these that the ideal mixture ends first.  That
ends every block in time, so after any slot a source is less than one block
away from its ideal part, however long the schedule.  No row is dropped or
repeated.

The ideal mixture runs on a clock: a source of weight w ends block i (from 0)
at (i + 1) / w.

Only the SOURCES_ALONE heaviest sources compete for slots one by one.  Any
others are lanes of sources whose weights differ by less than a factor of two.
A lane competes like a source, and its blocks come in the order of the clock,
which keeps these sources less than two blocks away from their ideal part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.session import materialize, sized_broadcast

#: Each slot looks at all lanes, so their number is kept small.
SOURCES_ALONE = 200

#: Slots worked out in one row, which bounds the memory of that task.
SLOTS_TOGETHER = 1_000_000

#: Slots of a shorter run within it; it only keeps the arrays that grow slot by slot short.
_RUN = 1000

#: ``lanes`` has the times at which each lane begins its blocks and ends the
#: last one, ``ends`` the time at the end of each slot.
_EARLIEST_END_FIRST = f"""
aggregate(
  sequence(0, (size(ends) - 1) div {_RUN}),
  named_struct('done', transform(lanes, k -> 0), 'runs', cast(array() as array<array<int>>)),
  (whole, run) -> transform(
    array(aggregate(
      slice(ends, run * {_RUN} + 1, {_RUN}),
      named_struct('done', whole.done, 'order', cast(array() as array<int>)),
      (state, now) -> transform(
        array(array_min(transform(lanes, (lane, k) -> if(
          get(lane.times, get(state.done, k) + 1) > 0 and get(lane.times, get(state.done, k)) < now,
          named_struct('end', get(lane.times, get(state.done, k) + 1), 'lane', k),
          null)))),
        next -> named_struct(
          'done', transform(state.done, (d, k) -> if(k = next.lane, d + 1, d)),
          'order', array_append(state.order, next.lane)))[0])),
    part -> named_struct('done', part.done, 'runs', array_append(whole.runs, part.order)))[0],
  whole -> transform(flatten(whole.runs), k -> lanes[k].lane))
"""


def source_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """Rows of each source; a NULL source counts as one named ''."""
    named = docs.select(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    return named.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights proportional to size ** exponent, which lifts small sources."""
    return sizes.select("source", F.pow(F.col("n_rows").cast("double"), F.lit(exponent)).alias("weight"))


def block_plan(sizes: DataFrame, weights: DataFrame, block_rows: int = 100) -> DataFrame:
    """Blocks, weight and lane of each source.

    A source without a positive weight gets the smallest weight of the others;
    weights of sources without rows have no effect.
    """
    positive = weights.where("weight > 0 and weight < double('infinity')")
    plan = sizes.join(positive.groupBy("source").agg(F.sum("weight").alias("weight")), "source", "left")
    known = plan.agg(F.min("weight").alias("least"), F.max("weight").alias("most"))
    plan = plan.crossJoin(F.broadcast(known)).select(
        "source",
        F.ceil(F.col("n_rows") / block_rows).cast("int").alias("n_blocks"),
        F.coalesce(F.coalesce("weight", "least") / F.col("most"), F.lit(1.0)).alias("weight"),
    )
    place = F.row_number().over(Window.orderBy(F.desc("weight"), "source"))
    return plan.withColumn("place", place).select(
        "source", "n_blocks", "weight",
        F.when(F.col("place") <= SOURCES_ALONE, F.col("place")).otherwise(F.floor(F.log2("weight")) - 1)
        .cast("int").alias("lane"),
    )


def block_ends(plan: DataFrame, lane: str) -> DataFrame:
    """lane, nth (from 1), time: when the ideal mixture has given nth blocks of a lane's sources.

    Between the times at which two sources run out, blocks pass at the rate of
    the weights that are left.
    """
    by_end = Window.partitionBy("lane").orderBy("end", "source")
    stretches = plan.select(F.expr(lane).alias("lane"), "source", "n_blocks", "weight",
                            (F.col("n_blocks") / F.col("weight")).alias("end")).select(
        "lane", "source", "end",
        (F.sum("n_blocks").over(by_end.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_blocks")).alias("gone"),
        F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing)).alias("rate"),
    ).withColumn("last", F.floor(F.col("gone") + F.col("rate") * F.col("end") + 1e-4))
    stretches = stretches.withColumn("first", F.lag("last", 1, 0).over(by_end) + 1)
    return stretches.where("first <= last").select(
        "lane", "gone", "rate", F.explode(F.sequence("first", "last")).alias("nth")
    ).select("lane", "nth", ((F.col("nth") - F.col("gone")) / F.col("rate")).alias("time"))


def block_schedule(plan: DataFrame, slots_together: int = SLOTS_TOGETHER) -> DataFrame:
    """source, block, slot: one row per block.

    The slots are given out one after the other, ``slots_together`` in one row;
    from one such row to the next go only the numbers of blocks that each lane has had.
    """
    in_order = Window.partitionBy("lane").orderBy("nth")
    lanes = materialize(block_ends(plan, "lane").withColumn("begin", F.lag("time", 1, 0.0).over(in_order)))
    ends = materialize(block_ends(plan, "0"))
    slots = plan.select(F.lit(0).cast("long").alias("slot"), "lane").limit(0)
    for start in range(0, ends.count(), slots_together):
        # A block that begins just when a slot ends is not for that slot, whatever the rounding.
        now = ends.where(F.col("nth").between(start + 1, start + slots_together)).agg(
            F.transform(F.sort_array(F.collect_list("time")), lambda t: t * (1 - 1e-10)).alias("ends"))
        had = slots.groupBy(F.col("lane").alias("_lane")).agg(F.count(F.lit(1)).alias("had"))
        waiting = lanes.join(F.broadcast(had), F.col("lane") == F.col("_lane"), "left").crossJoin(
            F.broadcast(now.select(F.array_max("ends").alias("until")))
        ).where("nth > coalesce(had, 0) and begin < until")
        blocks = F.sort_array(F.collect_list(F.struct("nth", "begin", "time")))
        times = F.concat(F.array(blocks[0]["begin"]), F.transform(blocks, lambda x: x["time"]))
        row = waiting.groupBy("lane").agg(times.alias("times")).agg(
            F.sort_array(F.collect_list(F.struct("lane", "times"))).alias("lanes")).crossJoin(now)
        given = materialize(row).select(F.posexplode(F.expr(_EARLIEST_END_FIRST)).alias("slot", "lane"))
        slots = slots.unionByName(materialize(given.select((F.col("slot") + F.lit(start)).cast("long").alias("slot"), "lane")))
    slots = slots.withColumn("nth", F.row_number().over(Window.partitionBy("lane").orderBy("slot")))
    blocks = plan.select("source", "lane", "weight", F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("block"))
    middle = (F.col("block") + 0.5) / F.col("weight")
    blocks = blocks.withColumn("nth", F.row_number().over(Window.partitionBy("lane").orderBy(middle, "source")))
    return blocks.join(slots, ["lane", "nth"]).select("source", "block", "slot")


def block_places(rows: DataFrame, block_rows: int) -> DataFrame:
    """source, bucket, block, begin, end: which hashes of a bucket belong to which block of its source.

    ``rows`` has source, bucket and hash.  The rows of a source, in the order of
    their buckets and hashes, are counted off into blocks.  A bucket holds
    about as many rows as a block, so no task sorts more than that.
    """
    buckets = rows.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sized_broadcast(materialize(buckets.select(
        "source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))))
    # Rows with equal hashes are folded first, however many they are.
    hashes = rows.groupBy("source", "bucket", "hash").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("source", "bucket").orderBy("hash")
    before = F.col("earlier") + F.sum("n").over(so_far) - F.col("n")
    blocks = hashes.join(buckets, ["source", "bucket"]).withColumn(
        "block", F.floor(before / block_rows).cast("int")).groupBy("source", "bucket", "block").agg(
        F.min("hash").alias("begin"))
    following = Window.partitionBy("source", "bucket").orderBy("block")
    return blocks.withColumn("end", F.lead("begin").over(following))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 100,
) -> DataFrame:
    """All rows of ``docs`` in mixed order, with their slot as ``mix_slot``.

    ``weights`` has columns source and weight.  The rows of a source are put
    in the order of a hash of ``key`` and counted off into blocks of
    ``block_rows``; only the last block is smaller.  Rows with equal keys share
    a block.  The result is sorted by slot, then by hash; written out, file
    order and row order keep the mix.  An input column named mix_slot is
    replaced.  An empty table gives an empty result.
    """
    plan = materialize(block_plan(source_sizes(docs, source), weights, block_rows))
    schedule = materialize(block_schedule(plan))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "mix_slot"]
    sizes = sized_broadcast(plan.select("source", "n_blocks"))
    rows = docs.select(
        F.struct(*columns).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.col(key), F.lit("mix")).alias("hash"),
    ).join(sizes, "source").withColumn("bucket", F.expr("int(pmod(hash, n_blocks))"))
    places = block_places(rows.select("source", "bucket", "hash"), block_rows)
    places = materialize(places.join(sized_broadcast(schedule), ["source", "block"]).select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "begin", "end", "slot"))
    here = (F.col("source") == F.col("_source")) & (F.col("bucket") == F.col("_bucket")) & (
        F.col("hash") >= F.col("begin")) & (F.col("end").isNull() | (F.col("hash") < F.col("end")))
    mixed = rows.join(sized_broadcast(places), here).sort("slot", "hash")
    return mixed.select("row.*", F.col("slot").cast("long").alias("mix_slot"))
