"""Group documents whose sets of word shingles are similar, by a T-occurrence search.

Two documents link when their Jaccard similarity is high enough; then they
share at least T shingles, T following from their sizes.  The search skips the
T - 1 longest inverted lists of each document, those of its most frequent
shingles: a partner must also stand in one of its short lists.  The shuffle
merges only short lists.  The shingles of the long lists are looked up by
binary search, and only in candidates that a short list gave.

Large groups of copies would still make many pairs, so

- equal sets are one from the start,
- each short list first links its members to one of them, and only members
  that this leaves in different groups are paired,
- a pair goes on only if 1,024-bit parity maps of both sets allow the needed
  overlap.  Each shingle flips one bit, so the maps differ in no more bits than
  the sets differ in shingles: no linked pair is lost.  Sets larger than that
  are compared by maps of their own size as well, as 1,024 bits say nothing
  about them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playmetrics.llm.graph import components
from playmetrics.llm.words import mix, row_blocks, shingle_sets
from playmetrics.session import materialize, sized_broadcast

#: Shingles known to have long lists, at most.  They only set the order in
#: which lists count as long; any order gives the same links.
FREQUENT_SHINGLES = 200_000
#: Shingles that a task counts at a time.
COUNTED_TOGETHER = 4_000_000
MAP_WORDS = 16

_COUNTS = pa.schema({"shingle": pa.int64(), "n": pa.int64()})
_SETS = pa.schema({
    "n_shingles": pa.int64(), "print1": pa.int64(), "print2": pa.int64(),
    "short": pa.list_(pa.int64()), "parity": pa.list_(pa.int64()), "wide": pa.binary(),
})


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, rarest first.

    All shingles are counted, and those found twice or more by one task are
    added up, so one that is frequent in the corpus can't be missed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def repeated() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], _COUNTS)

        for batch in batches:
            for first, last in row_blocks(batch.column(0)):
                waiting.append(shingle_sets(batch.column(0).slice(first, last - first), words)[0])
                size += len(waiting[-1])
                if size >= COUNTED_TOGETHER:
                    yield repeated()
                    waiting, size = [], 0
        if waiting:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, from_arrow_schema(_COUNTS))
    most = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    return np.array([r[0] for r in most.collect()][::-1], np.int64).view(np.uint64)


def parity_map(shingles: np.ndarray) -> bytes | None:
    """One bit or more for each shingle of a large set; None for a set that MAP_WORDS can tell apart."""
    if len(shingles) <= 32 * MAP_WORDS:
        return None
    bits = 1 << (len(shingles) - 1).bit_length()
    flips = np.bincount(((shingles >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool), bitorder="little").tobytes()


def bits_apart(one: bytes, other: bytes) -> int:
    """How many bits two maps differ in, the longer one folded to the length of the other."""
    size = min(len(one), len(other)) // 8
    folded = [np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, size)) for m in (one, other)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def describe_sets(docs: DataFrame, words: int, percent: int, key: str) -> DataFrame:
    """Per document: key, n_shingles, fingerprint, shingles of its short lists, parity maps."""
    frequent = frequent_shingles(docs, words)
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = known.value
        for batch in batches:
            for first, last in row_blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                shingles, offsets = shingle_sets(part.column(1), words)
                sizes = np.diff(offsets)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                rank = np.zeros(len(shingles), np.int64)
                if len(values):
                    place = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
                    rank = np.where(values[place] == shingles, ranks[place] + 1, 0)
                by_rarity = np.argsort(rows * (len(values) + 1) + rank, kind="stable")
                n_short = np.where(sizes, sizes + (-percent * sizes) // 100 + 1, 0)
                short = by_rarity[np.arange(len(rows)) - offsets[:-1][rows] < n_short[rows]]
                sums = [np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(k)))][offsets] for k in (1, 2)]
                bit = ((shingles >> np.uint64(20)) % np.uint64(64 * MAP_WORDS)).astype(np.int64)
                flips = np.bincount(rows * 64 * MAP_WORDS + bit, minlength=len(sizes) * 64 * MAP_WORDS) & 1
                parity = np.packbits(flips.astype(bool), bitorder="little").view(np.int64)
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_short)], pa.int32()),
                                             pa.array(shingles[short].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * MAP_WORDS, pa.int32()),
                                             pa.array(parity)),
                ]
                prints = [pa.array(np.diff(s).view(np.int64)) for s in sums]
                wide = [parity_map(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch([part.column(0), pa.array(sizes), *prints, *lists, pa.array(wide, pa.binary())],
                                      names=[batch.schema.names[0], *_SETS.names])

    schema = StructType(docs.select(key).schema.fields + from_arrow_schema(_SETS).fields)
    return docs.select(key, "text").mapInArrow(describe, schema)


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _maps_fit(a: str, b: str, percent: int) -> Column:
    """Whether two sets (n, m0, m1 ...) can share enough shingles."""
    differ = sum((F.bit_count(F.col(f"{a}.m{k}").bitwiseXOR(F.col(f"{b}.m{k}"))) for k in range(MAP_WORDS)), F.lit(0))
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return differ <= both - 2 * F.ceil(percent * both / (100 + percent))


def wide_maps_fit(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those of two large sets whose own maps (id, n, wide) rule them out."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, m, one, other in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                both = (n or 0) + (m or 0)
                kept.append(one is None or other is None
                            or bits_apart(one, other) <= both - 2 * -(-percent * both // (100 + percent)))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one, other = wide.toDF("a", "n_a", "wide_a"), wide.toDF("b", "n_b", "wide_b")
    full = pairs.join(one, "a", "left").join(other, "b", "left").select("a", "b", "n_a", "n_b", "wide_a", "wide_b")
    return full.mapInArrow(fit, full.select("a", "b").schema)


def verified_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int, key: str) -> DataFrame:
    """The pairs (a, b) of keys whose documents are similar enough."""
    pairs = materialize(pairs)
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("_key")).distinct())

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_blocks(batch.column(1)):
                part = batch.slice(first, last - first)
                shingles, offsets = shingle_sets(part.column(1), words)
                sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other)), key=len)
                place = np.minimum(np.searchsorted(many, few), len(many) - 1)
                shared = int((many[place] == few).sum())
                similar.append(100 * shared >= percent * (len(few) + len(many) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.join(sized_broadcast(wanted), F.col(key) == F.col("_key"), "left_semi").select(key, "text")
    sets = materialize(texts.mapInArrow(shingle, f"id {kind}, shingles binary"))
    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    full = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    return materialize(full.mapInArrow(compare, f"a {kind}, b {kind}"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """key, n_shingles, component_id: one row per row of ``docs`` (key, text).

    A document's shingles are its distinct runs of ``words`` words, or its whole
    word sequence if it has fewer.  Documents link when they share at least
    ``percent`` percent of all shingles of both; component_id is the smallest
    key reachable by links.  A document without words, or with a NULL text, has
    no shingles and links with nothing.  Keys should be unique.
    """
    described = describe_sets(docs, words, percent, key).withColumn("_row", F.monotonically_increasing_id())
    described = materialize(described)
    # One row stands for all with an equal set; the others need no lists.
    equal = described.where("n_shingles > 0").groupBy(F.col("print1").alias("_1"), F.col("print2").alias("_2")).agg(
        F.min(F.when(F.col(key).isNotNull(), F.struct(key, "_row"))).alias("first"), F.count(F.lit(1)).alias("copies"))
    equal = sized_broadcast(materialize(equal.where("copies > 1").drop("copies")))
    described = described.join(equal, (F.col("print1") == F.col("_1")) & (F.col("print2") == F.col("_2")), "left")
    distinct = described.where("n_shingles > 0 and (first is null or first._row = _row)").select(
        F.col(key).alias("id"), F.col("n_shingles").alias("n"), "short", "parity", "wide")
    wide = distinct.where("wide is not null").select("id", "n", "wide")
    maps = distinct.select("id", F.struct("n", *[F.col("parity")[k].alias(f"m{k}") for k in range(MAP_WORDS)]).alias("map"))

    # The smaller set of a pair shares one of its first few short lists.
    few = F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    postings = distinct.select("id", "n", F.posexplode("short").alias("place", "shingle")).select(
        "id", "n", "shingle", (F.col("place") < few).alias("first"))
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("members"), F.bool_or("first").alias("met"))
    shared = shared.where("members > 1 and met").select("shingle")
    lists = materialize(postings.join(sized_broadcast(materialize(shared)), "shingle", "left_semi"))
    heads = sized_broadcast(materialize(lists.groupBy("shingle").agg(F.min(F.struct("id", "n")).alias("head"))))

    def allowed(pairs: DataFrame) -> DataFrame:
        one, other = maps.toDF("a", "map_a"), maps.toDF("b", "map_b")
        return pairs.join(one, "a").join(other, "b").where(_maps_fit("map_a", "map_b", percent)).select("a", "b")

    to_head = lists.join(heads, "shingle").where(
        (F.col("id") != F.col("head.id")) & _sizes_fit(F.col("n"), F.col("head.n"), percent))
    to_head = to_head.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct()
    links = verified_links(wide_maps_fit(allowed(to_head), wide, percent), docs, words, percent, key)

    # Lists whose members are still in different groups.
    grouped = components(links)
    members = lists.join(grouped, lists["id"] == grouped["node"], "left").select(
        "shingle", "id", "first", F.coalesce("component", "id").alias("component"))
    mixed = members.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    members = materialize(members.join(mixed, "shingle", "left_semi").join(maps, "id"))
    one = members.where("first").select("shingle", F.struct("id", "component", "map.*").alias("one"))
    other = members.select("shingle", F.struct("id", "component", "map.*").alias("other"))
    across = one.join(other, (one["shingle"] == other["shingle"]) & (F.col("one.n") <= F.col("other.n"))
                      & (F.col("one.component") != F.col("other.component"))
                      & _sizes_fit(F.col("one.n"), F.col("other.n"), percent) & _maps_fit("one", "other", percent))
    across = across.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()
    links = links.unionByName(verified_links(wide_maps_fit(across, wide, percent), docs, words, percent, key))

    grouped = sized_broadcast(materialize(components(links)))
    stands_for = described.select(key, "n_shingles", F.coalesce(f"first.{key}", key).alias("_id"))
    return stands_for.join(grouped, (F.col("n_shingles") > 0) & (F.col("_id") == F.col("node")), "left").select(
        key, "n_shingles", F.coalesce("component", "_id").alias("component_id"))
