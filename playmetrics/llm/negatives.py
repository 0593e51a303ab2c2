"""Find hard negatives: vectors of another label that come close to an anchor, but not too close.

Scores are integer inner products.  Most pairs need no exact score: each vector
is cut into segments, and each segment is known by its mean and its deviation.
Two segments' product lies within the product of their deviations around that of
their means, so the sums over all segments bound the score from above.  Pairs
that may still matter are bounded again by segments half as long, and so on, and
what is left is scored exactly.

The anchors are a small part of all vectors.  They are searched in portions of
bounded size, each in two passes over all vectors: one for the positives, one for
the negatives.  Each task keeps only the best rows for each anchor, and what it
has found so far raises the score that further rows need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the anchors that tasks hold at a time.
ANCHOR_BYTES = 32 << 20

#: Segments of the bounds, coarse first.
LEVELS = (4, 8, 16)

#: Rows scored together, and the share of pairs above which scoring all is faster than bounding them one by one.
ROWS_TOGETHER, DENSE = 1024, 0.02

#: Room for the rounding of the bounds, which are 32-bit sums.
SLACK = 1e-4

_NO_SCORE = -np.inf


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``size`` components, and these as floor(scale * component)."""
    places = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(places), size)
    usable = np.isfinite(values).all(axis=1)
    return places[usable], np.floor(scale * values[usable])


class Segments:
    """Vectors with the means and deviations of their segments at each level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % LEVELS[-1]))).astype(np.float32)
        self.levels = []
        for level in LEVELS:
            parts = padded.reshape(len(vectors), level, padded.shape[1] // level)
            means = parts.mean(axis=2)
            deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
            self.levels.append(np.hstack([means * np.float32(parts.shape[2] ** 0.5), deviations]))
        self.norms = np.sqrt((padded.astype(np.float64) ** 2).sum(axis=1))


def close_pairs(anchors: Segments, rows: Segments, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """anchor, row and score of all pairs whose score reaches what the anchor needs."""
    largest = anchors.norms.max(initial=0) * rows.norms.max(initial=0)
    least = needed - SLACK * largest - 1
    may = anchors.levels[0] @ rows.levels[0].T >= least[:, None]
    if may.mean() <= DENSE:
        a, r = np.nonzero(may)
        for one, other in zip(anchors.levels[1:], rows.levels[1:], strict=True):
            stays = np.einsum("ij,ij->i", one[a], other[r]) >= least[a]
            a, r = a[stays], r[stays]
        scores = np.einsum("ij,ij->i", anchors.vectors[a], rows.vectors[r])
        stays = scores >= needed[a]
        return a[stays], r[stays], scores[stays]
    # Sums below 2 ** 24 are exact in 32 bits.
    kind = np.float32 if largest < 1 << 24 else np.float64
    scores = anchors.vectors.astype(kind) @ rows.vectors.astype(kind).T
    a, r = np.nonzero(scores >= needed[:, None])
    return a, r, scores[a, r].astype(np.float64)


class Best:
    """The ``most`` highest scores of each group, equal ones by smaller id."""

    def __init__(self, groups: int, most: int):
        self.most, self.needed = most, np.full(groups, _NO_SCORE)
        self.group, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        group, ids = np.r_[self.group, group], np.r_[self.id, ids]
        score = np.r_[self.score, score]
        order = np.lexsort((ids, -score, group))
        group, ids, score = group[order], ids[order], score[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < self.most
        self.group, self.id, self.score = group[kept], ids[kept], score[kept]
        full = rank == self.most - 1
        self.needed[group[full]] = score[full]


def _search(vectors: DataFrame, anchors: dict[str, np.ndarray], scale: int, most: int) -> DataFrame:
    """anchor, slot, other, score: the best rows for each anchor, as far as each task knows them.

    With ``positives``, an array of scores by anchor and slot, these are rows of
    other labels for each slot; else rows of the anchor's label in slot 0.
    """
    known = vectors.sparkSession.sparkContext.broadcast(anchors)
    schema = "anchor long, slot int, other long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = known.value
        mine, ids, labels = Segments(anchors["vectors"]), anchors["ids"], anchors["labels"]
        positives = anchors.get("positives")
        if positives is not None:
            # NaN, for a positive that is missing, lets nothing through.
            low, high = 30 * positives, 90 * positives
            slots = positives.shape[1]
        else:
            slots = 1
        best = Best(len(ids) * slots, most)
        for batch in batches:
            for first in range(0, len(batch), ROWS_TOGETHER):
                part = batch.slice(first, ROWS_TOGETHER)
                places, values = whole_vectors(part.column(2), mine.vectors.shape[1], scale)
                row_ids = part.column(0).to_numpy(zero_copy_only=False)[places]
                row_labels = part.column(1).to_numpy(zero_copy_only=False)[places]
                needed = best.needed.reshape(len(ids), slots)
                if positives is not None:
                    needed = np.where(np.isnan(positives), np.inf, np.maximum(needed, low / 100))
                a, r, score = close_pairs(mine, Segments(values), needed.min(axis=1))
                same = labels[a] == row_labels[r]
                if positives is None:
                    fits = same & (ids[a] != row_ids[r])
                    best.add(a[fits], row_ids[r[fits]], score[fits])
                    continue
                a, r, score = a[~same], r[~same], score[~same]
                for slot in range(slots):
                    fits = ((100 * score >= low[a, slot]) & (100 * score <= high[a, slot])
                            & (score >= best.needed[a * slots + slot]))
                    best.add(a[fits] * slots + slot, row_ids[r[fits]], score[fits])
        yield pa.record_batch([
            pa.array(ids[best.group // slots]), pa.array((best.group % slots).astype(np.int32)), pa.array(best.id),
            pa.array(best.score.astype(np.int64))], names=["anchor", "slot", "other", "score"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(search, schema)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` of what all tasks found for each anchor and slot, with their rank from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; other columns are left out.
    ``is_anchor`` picks the anchors, a small part of them.  Components count as
    floor(``scale`` * component); scores are exact below 2 ** 53.  Higher scores
    come first, equal ones by smaller vec_id.  An anchor's positives are the first
    rows of its own label besides itself; the negatives of a positive are the
    first rows of other labels that have 30 to 90 percent of its score.

    Rows with a NULL vec_id or label, a NULL vector or any NULL or non-finite
    component take no part.  Vectors of different length don't meet.  Repeated
    rows count one by one, but an anchor is searched once.
    """
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        "vec_id", F.col("label").cast("long").alias("label"), "embedding")
    chosen = rows.where(is_anchor).dropDuplicates(["vec_id"])
    sizes = chosen.groupBy(F.size("embedding").alias("n")).count().where("n > 0").collect()
    parts = []
    for size, count in sizes:
        portions = -(-count * size * 8 // ANCHOR_BYTES)
        for portion in range(portions):
            here = chosen.where((F.size("embedding") == size) & (F.abs(F.hash("vec_id")) % portions == portion))
            parts.append(_mine(rows, here.toArrow(), size, positives, negatives, scale))
    if not parts:
        return rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, parts)


RESULT = T.StructType([
    T.StructField("anchor_id", T.LongType()), T.StructField("positive_id", T.LongType()),
    T.StructField("rank", T.IntegerType()), T.StructField("negative_id", T.LongType()),
    T.StructField("positive_score", T.LongType()), T.StructField("negative_score", T.LongType())])


def _mine(rows: DataFrame, table: pa.Table, size: int, positives: int, negatives: int, scale: int) -> DataFrame:
    """``mine_negatives`` for one portion of the anchors."""
    table = table.combine_chunks()
    places, values = whole_vectors(table.column("embedding").combine_chunks(), size, scale)
    ids, labels = (table.column(c).to_numpy()[places] for c in ("vec_id", "label"))
    order = np.argsort(ids)
    anchors = {"ids": ids[order], "labels": labels[order], "vectors": values[order]}
    found = _ranked(_search(rows, anchors, scale, positives), positives).toArrow()
    # At most ``positives`` rows for each anchor of this portion.
    at = np.searchsorted(anchors["ids"], found.column("anchor").to_numpy())
    slot = found.column("rank").to_numpy() - 1
    scores = np.full((len(ids), positives), np.nan)
    scores[at, slot] = found.column("score").to_numpy()
    spark = rows.sparkSession
    known = spark.createDataFrame(found.select(["anchor", "rank", "other", "score"])).select(
        "anchor", (F.col("rank") - 1).alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    best = _ranked(_search(rows, anchors | {"positives": scores}, scale, negatives), negatives)
    return best.join(F.broadcast(known), ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
