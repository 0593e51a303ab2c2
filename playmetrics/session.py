"""Session helpers: durable materialisation, size-checked broadcasts, settings.

Everything here works on a session handed in by the caller; the library never
creates its own cluster session.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest join side that is shipped to every task, in bytes of its hash table.
# Sides are measured after they are materialised, so the check is exact and
# reads no more than the side itself.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024
# What a hash table holds for each row besides its values.
ROW_OVERHEAD_BYTES = 40

# Settings the jobs are tuned for.  They are suggestions for the caller's
# session builder; nothing in the library depends on them for correctness.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Target input bytes per scan split, and per shuffle partition before
# adaptive coalescing; the cap keeps map x reduce shuffle blocks manageable.
TARGET_SPLIT_BYTES = 256 * 1024 * 1024
TARGET_SHUFFLE_BYTES = 1024 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 50_000


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle and scan sizing for a RAW input of ``input_bytes`` on ``total_cores`` cores.

    Scan splits of 256 MB keep a task's nested rows within executor memory.
    The initial shuffle partition count is about one per GB of input (at
    least two waves of tasks, at most 50 000 so the map x reduce block count
    stays manageable); adaptive execution then coalesces small partitions
    toward 256 MB and splits skewed ones.
    """
    by_size = -(-input_bytes // TARGET_SHUFFLE_BYTES)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * total_cores, by_size))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_SPLIT_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_SPLIT_BYTES),
        # The streaming upsert keeps one survivor per event id in state; a
        # RocksDB store keeps that on local disk instead of executor memory.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is.  A session without that setting (a local test
    run) gets a fresh private folder, and a non-local master without it is
    refused rather than silently writing to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster session"
            )
        configured = tempfile.mkdtemp(prefix="playmetrics-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage, so a build of many
    tables holds the shuffles of all of them on disk at once.  Meant for writes,
    whose plans are never run again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a result feeds more than one job and must be identical in each
    (for example sort positions that become surrogate keys).  The data lands
    in the shared checkpoint folder, so a lost executor does not force a
    recomputation that could differ.  The shuffle files behind it are deleted.
    """
    checkpoint_dir(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        # A plan of its own, so that the caller's can still be run again.
        return df.select("*").checkpoint(eager=True)


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory: 8 for a number, more for texts and nested values."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, (T.ArrayType, T.MapType)):
        return 8 + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return F.lit(8)


def table_bytes(df: DataFrame) -> int:
    """About how many bytes a hash table of all rows takes."""
    row = sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(ROW_OVERHEAD_BYTES))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows take no more than ``max_bytes``.

    Callers pass materialised tables, so measuring is cheap.  Above the limit
    the join stays a shuffle join and adaptive execution decides.
    """
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df
