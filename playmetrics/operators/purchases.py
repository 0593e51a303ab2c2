"""Match purchases that the app logged with the store's charges."""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmetrics.operators.facts import pivot_params

#: A charge comes at most so long after its purchase.
MAX_DELAY_SECONDS = 90

_PAIRS = pa.schema([*[(name, pa.string()) for name in (
    "event_id", "receipt_id", "state", "user_pseudo_id", "product_id")], ("delay_seconds", pa.float64())])
_ROWS_TOGETHER = 10_000


def _pairs(rows: Iterator[dict]) -> Iterator[tuple]:
    """Output rows for purchases and charges sorted by player, product and time, purchases first.

    Only purchases that a later charge can still take are remembered.
    """
    waiting, here = deque(), None
    for row in rows:
        who = (row["user_pseudo_id"], row["product_id"])
        time = row["time"]
        while waiting and (who != here or time - waiting[0][0] > MAX_DELAY_SECONDS * 1_000_000):
            yield (waiting.popleft()[1], None, "not charged", *here, None)
        here = who
        if row["receipt_id"] is None:
            if None in who or time is None:
                yield (row["event_id"], None, "not charged", *who, None)
            else:
                waiting.append((time, row["event_id"]))
        elif waiting:
            bought, event_id = waiting.popleft()
            yield (event_id, row["receipt_id"], "matched", *who, (time - bought) / 1e6)
        else:
            yield (None, row["receipt_id"], "not logged", *who, None)
    for _, event_id in waiting:
        yield (event_id, None, "not charged", *here, None)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = _pairs(row for batch in batches for row in batch.to_pylist())
    while found := list(itertools.islice(pairs, _ROWS_TOGETHER)):
        yield pa.RecordBatch.from_pylist([dict(zip(_PAIRS.names, pair)) for pair in found], _PAIRS)


def purchase_reconciliation(events: DataFrame, params: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every purchase and every charge once: matched, not charged or not logged.

    Charges choose in order of time, each the earliest free purchase of the
    same player and product at most MAX_DELAY_SECONDS before it.  All purchases
    wait equally long, so no other way of pairing gives more pairs.  Rows
    without a player, product or time pair with nothing.  A task reads its
    rows as a stream, so a player with very many purchases needs no more memory.
    """
    bought = events.where("event_name = 'in_app_purchase'").select(
        "event_id", "user_pseudo_id", F.col("event_timestamp").alias("time")
    ).join(pivot_params(params).select("event_id", "product_id"), "event_id", "left")
    none = F.lit(None).cast("string")
    columns = ["user_pseudo_id", "product_id", "time", "event_id", "receipt_id"]
    charged = receipts.select(
        "user_pseudo_id", "product_id", F.col("charged_timestamp").alias("time"), none.alias("event_id"), "receipt_id")
    both = bought.withColumn("receipt_id", none).select(columns).unionByName(charged)
    # Rows that can't pair are spread by their own ids.
    alone = F.when(F.col("user_pseudo_id").isNull() | F.col("product_id").isNull(), F.coalesce("event_id", "receipt_id"))
    order = ["user_pseudo_id", "product_id", "time", "receipt_id", "event_id"]
    # NULLs sort first: purchases come before charges of the same moment.
    sorted_rows = both.repartition("user_pseudo_id", "product_id", alone).sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(_match, from_arrow_schema(_PAIRS))
