"""Dense surrogate keys 1..N in a total order, without a single-partition step.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead the rows are range-partitioned and sorted by the key order
(``orderBy``: sampling splits even a heavily repeated sort value across
tasks) and written once, as columns, to the shared scratch folder.  A row's
key is its place in its file plus the rows of all earlier files.  These sums
(one small row per file, so bounded by the partition count, not the data) are
broadcast: no further shuffle, and a reader of few columns reads only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.session import materialize, scratch_path, short_lived_shuffles


def surrogate_key(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Prepend a dense ``bigint`` key 1..N following ``order_by`` (must be total)."""
    path = scratch_path(df.sparkSession, "sorted")
    with short_lived_shuffles(df.sparkSession):
        df.orderBy(*order_by).write.parquet(path, compression="zstd")
    files = df.sparkSession.read.schema(df.schema).parquet(path)
    # Files are named after the number of their partition, then of the file within it.
    file, number = F.col("_metadata.file_name"), F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = files.groupBy(file.alias("_file")).agg(F.count(F.lit(1)).alias("n"))
    offsets = materialize(counts.select("_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset")))
    placed = files.select("*", file.alias("_name"), F.col("_metadata.row_index").alias("_index"))
    key = F.col("_offset") + F.col("_index") + 1
    return placed.join(F.broadcast(offsets), F.col("_name") == F.col("_file")).select(key.alias(name), *df.columns)


def number_few(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """``surrogate_key`` for tables whose size the game bounds (event names, levels): one sorted task."""
    number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return materialize(df.select(number.alias(name), *df.columns))
