"""Find benchmark passages in documents by an FM-index of each shard of the corpus.

A benchmark item's phrases are its windows of WINDOW_WORDS consecutive words;
an item with fewer words is one phrase.  A shard is a few megabytes of
documents.  Words that no phrase has are breaks in its index, since no
occurrence can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playmetrics.llm.fm_index import FmIndex
from playmetrics.llm.words import ALPHANUMERIC, row_blocks, word_hashes
from playmetrics.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20
#: Bytes of benchmark text searched in one pass over the corpus.  More text is
#: searched in several passes, so what is sent to the executors stays bounded.
PASS_BYTES = 16 << 20

_FOUND = pa.schema({
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()})),
    "items": pa.list_(pa.string()),
})


class Phrases:
    """The distinct phrases of some items as rows of word numbers, by length."""

    def __init__(self, names: list[str], texts: list[str], window: int):
        hashes, offsets = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.names = np.array(names, object)
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        rows: dict[int, list[np.ndarray]] = {}
        items: dict[int, list[np.ndarray]] = {}
        for item, (first, last) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if size := min(window, last - first):
                found = np.lib.stride_tricks.sliding_window_view(numbers[first:last], size)
                rows.setdefault(size, []).append(found)
                items.setdefault(size, []).append(np.full(len(found), item))
        #: length: (distinct phrases, their number for each item that has one, that item)
        self.by_length = {}
        for size, found in rows.items():
            distinct, number = np.unique(np.concatenate(found), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([number.ravel(), np.concatenate(items[size])], 1), axis=0)
            self.by_length[size] = distinct, pairs[:, 0], pairs[:, 1]

    def occurrences(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """First word, length and item of all occurrences in a shard's words; an item may repeat."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        starts = np.zeros(len(hashes) + 1, bool)
        starts[offsets] = True
        # A break before every document, and one for each run of unknown words.
        text = np.insert(symbols, np.flatnonzero(starts), 0)
        origin = np.arange(len(text)) - np.cumsum(np.insert(np.zeros(len(symbols), int), np.flatnonzero(starts), 1))
        kept = (text > 0) | np.r_[True, text[:-1] > 0]
        text, origin = np.append(text[kept], 0), origin[kept]
        index = FmIndex(text, len(self.vocabulary))
        for size, (phrases, numbers, items) in self.by_length.items():
            low, high = index.find(phrases)
            counts = high - low
            if not counts.any():
                continue
            phrase = np.repeat(np.arange(len(phrases)), counts)
            places = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
            words = origin[index.locate(places)]
            # Each occurrence once for every item that has the phrase.
            from_, to = np.searchsorted(numbers, phrase), np.searchsorted(numbers, phrase, "right")
            repeat = to - from_
            which = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(from_, repeat)
            yield np.repeat(words, repeat), size, items[which]


def _merged(first: np.ndarray, last: np.ndarray) -> list[dict[str, int]]:
    """Overlapping and touching spans taken together."""
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.r_[True, first[1:] > last[:-1]]
    return [{"first": int(a), "last": int(b)} for a, b in
            zip(first[new], last[np.r_[np.flatnonzero(new)[1:] - 1, len(last) - 1]], strict=True)]


def _scan_shard(shard: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    """Key, n_words, spans and items of a shard's documents."""
    hashes, offsets = word_hashes(shard.column(1), ALPHANUMERIC)
    spans: list[list] = [[] for _ in range(len(shard))]
    items: list[list] = [[] for _ in range(len(shard))]
    found = list(phrases.occurrences(hashes, offsets)) if len(hashes) and len(phrases.vocabulary) else []
    if found:
        first = np.concatenate([words for words, _, _ in found])
        last = np.concatenate([words + size for words, size, _ in found])
        item = np.concatenate([item for _, _, item in found])
        row = np.searchsorted(offsets, first, "right") - 1
        order = np.argsort(row, kind="stable")
        first, last, item, row = first[order], last[order], item[order], row[order]
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], len(row)], strict=True):
            r = row[a]
            spans[r] = _merged(first[a:b] - offsets[r], last[a:b] - offsets[r])
            items[r] = phrases.names[np.unique(item[a:b])].tolist()
    columns = map(pa.array, (np.diff(offsets), spans, items), _FOUND.types)
    return pa.record_batch([shard.column(0), *columns], names=[shard.schema.names[0], *_FOUND.names])


_COVERED = """
aggregate(array_sort(spans), named_struct('words', 0L, 'last', 0L),
  (done, s) -> named_struct(
    'words', done.words + greatest(0L, s.last - greatest(s.first, done.last)),
    'last', greatest(done.last, s.last)),
  done -> done.words)
"""


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id"
) -> DataFrame:
    """key, n_words, n_hit, spans, items: one row per row of ``docs``.

    ``benchmark`` has item_id and text.  spans are the words [first, last)
    inside any occurrence, merged; n_hit is how many they are; items are the
    distinct ids of items found, as strings in order.  An item without id is
    named ''.  NULL texts have no words.  Keys may repeat or be NULL.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    rows = docs.select(F.col(key).alias("_row"), "text")
    if passes > 1:
        # What the passes find is put together by row, as keys may repeat.
        rows = materialize(docs.select(
            F.struct(F.monotonically_increasing_id().alias("number"), F.col(key).alias("key")).alias("_row"), "text"))
    schema = StructType(rows.select("_row").schema.fields + from_arrow_schema(_FOUND).fields)

    def search(number: int) -> DataFrame:
        some = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number).collect()
        phrases = spark.sparkContext.broadcast(Phrases([r[0] for r in some], [r[1] for r in some], window))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last in row_blocks(batch.column(1), SHARD_BYTES):
                    shard = batch.slice(first, last - first)
                    yield _scan_shard(shard, phrases.value)

        return rows.mapInArrow(scan, schema)

    found = search(0)
    for number in range(1, passes):
        found = found.unionByName(search(number))
    if passes > 1:
        found = found.groupBy("_row").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items")).withColumn("_row", F.col("_row.key"))
    return found.select(F.col("_row").alias(key), "n_words", F.expr(_COVERED).alias("n_hit"), "spans",
                        F.array_sort(F.array_distinct("items")).alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """find_passages with the items as number and digest, and whether any word was hit."""
    found = find_passages(docs, benchmark, key=key)
    return found.select(
        key, "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
