"""Reading the RAW event log.

RAW is nested Parquet, either one file/folder or a root laid out as
``<root>/event_date=YYYY-MM-DD/``.  It is always read with the fixed schema,
so a file that lacks a column reads it as NULL instead of changing the
table's shape, and date filters prune whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmetrics.schema import RAW_SCHEMA


def read_raw(
    spark: SparkSession,
    path: str,
    dates: Iterable[dt.date | str] | None = None,
) -> DataFrame:
    """Scan RAW with the fixed schema, optionally restricted to some dates.

    The date filter sits directly on the partition column, so on a
    partitioned root it shows up as ``PartitionFilters`` and unselected
    folders are never listed or opened.
    """
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    if dates is not None:
        wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
        df = df.where(F.col("event_date").isin(wanted))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan that yields fewer tasks than the session has cores one round-robin shuffle.

    A RAW folder of many files already splits into many tasks and is left
    alone.  A single file with one row group would otherwise run the
    flattening, the parameter explode and the map-side deduplication of the
    whole input in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_files(
    spark: SparkSession, table: str, path: str, schema: StructType, partition_by: list[str], recover: bool = True
) -> None:
    """Make ``table`` an external catalog table over the files at ``path``, whatever it showed before.

    Only the catalog entry is replaced.  A managed table of that name, which
    owns its files, is refused.  With ``recover`` its partitions are those found below ``path``.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise RuntimeError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by and recover:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
