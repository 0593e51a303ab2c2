"""Releases of the published tables: readers see a finished build as a whole, or the one before.

Every build writes new folders, ``<layer>/<table>/event_date=.../release=<id>/``
or ``<layer>/<table>/release=<id>/``, and leaves those of earlier builds alone.  A
release is one record that names the folders of all its tables.  Adding that
record, which is one small file, makes it current; so a build that fails or
stops halfway changes nothing for readers, tables that a build leaves alone are
shared with the release before, and an earlier release can be made current again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.session import materialize, short_lived_shuffles
from playmetrics.sources.raw import register_files

STAGING_TABLES = ["stg_events", "stg_event_params", "stg_user_properties"]
CORE_TABLES = ["core_events", "core_event_params", "core_user_properties"]
MART_TABLES = [
    "dim_event", "dim_date", "dim_user", "dim_game_content", "fact_events", "daily_kpis",
    "gameplay_performance",
]
ALL_TABLES = STAGING_TABLES + CORE_TABLES + MART_TABLES

# Physical layout of each published table: 'date' tables are partitioned by
# event_date, 'range' tables grow with the data and are range-partitioned
# files, 'single' tables are bounded (days, names, content) and get one file.
LAYOUT = {
    "stg_events": ("date", ["event_date", "event_name"]),
    "stg_event_params": ("date", ["event_date", "parameter_name"]),
    "stg_user_properties": ("date", ["event_date", "property_name"]),
    "core_events": ("date", ["event_date", "event_name"]),
    "core_event_params": ("date", ["event_date", "parameter_name"]),
    "core_user_properties": ("date", ["event_date", "property_name"]),
    "fact_events": ("date", ["event_date", "event_name"]),
    "dim_user": ("range", ["user_pseudo_id"]),
    "dim_event": ("single", ["event_group", "event_name"]),
    "dim_date": ("single", ["calendar_date"]),
    "daily_kpis": ("single", ["calendar_date"]),
    "dim_game_content": ("single", ["game_mode", "content_sort_order"]),
    "gameplay_performance": ("single", ["game_mode", "content_sort_order"]),
}
LAYER_OF = {
    **{t: "staging" for t in STAGING_TABLES},
    **{t: "core" for t in CORE_TABLES},
    **{t: "mart" for t in MART_TABLES},
}

#: Every row of the large tables has an event id, whose random digits Snappy can't shorten.
COMPRESSION = "zstd"

_NO_RECORDS = T.StructType([T.StructField("value", T.StringType())])


class Published:
    """The tables of a warehouse root as its current release has them.

    An open reader stays with its release, whatever is published meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], _NO_RECORDS).write.mode("ignore").text(self._records_path)
        place = F.get_json_object("value", "$.place").cast("long")
        last = spark.read.text(self._records_path).orderBy(place.desc()).first()
        record = json.loads(last.value) if last else {"place": 0, "release": None, "tables": {}, "dates": []}
        self.place: int = record["place"]
        #: Id of the release, None before the first.
        self.release: str | None = record["release"]
        #: Schema and release by date (or '') of each table.
        self.tables: dict[str, dict] = record["tables"]
        self._frames: dict[str, DataFrame] = {}
        #: RAW dates that the release holds.
        self.dates: list[str] = record["dates"]

    @property
    def _records_path(self) -> str:
        return f"{self.root}/_releases"

    def base(self, name: str) -> str:
        return f"{self.root}/{LAYER_OF[name]}/{name}"

    def schema(self, name: str) -> T.StructType:
        """The table's columns as written; its files can't tell if it has no rows."""
        return T.StructType.fromJson(self.tables[name]["schema"])

    def folders(self, name: str) -> dict[str, str]:
        """Folder of each date of a table; other tables have one, under ''."""
        return {date: f"{self.base(name)}/{f'event_date={date}/' if date else ''}release={release}"
                for date, release in self.tables[name]["parts"].items()}

    def read(self, name: str) -> DataFrame:
        """A table; its folders are listed once for each reader."""
        if name not in self._frames:
            self._frames[name] = self._scan(name)
        return self._frames[name]

    def _scan(self, name: str) -> DataFrame:
        schema, folders = self.schema(name), list(self.folders(name).values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("release", T.StringType())])
        files = self.spark.read.schema(stored).option("basePath", self.base(name)).parquet(*folders)
        return files.select(schema.names)

    def register(self) -> None:
        """Show the release's tables in the catalog, as staging.*, core.* and mart.*.

        The catalog changes table by table; readers that need all tables of one
        release use this class.
        """
        for name in self.tables:
            layer, folders = LAYER_OF[name], self.folders(name)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            table = f"{layer}.{name}"
            if LAYOUT[name][0] != "date":
                register_files(self.spark, table, folders[""], self.schema(name), [])
                continue
            register_files(self.spark, table, self.base(name), self.schema(name), ["event_date"], recover=False)
            parts = " ".join(f"PARTITION (event_date='{d}') LOCATION '{folder}'" for d, folder in folders.items())
            if parts:
                self.spark.sql(f"ALTER TABLE {table} ADD {parts}")


class Build(Published):
    """The next release in the making; it starts with the tables of the current one."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.release = uuid.uuid4().hex

    def write(self, name: str, df: DataFrame, dates: list[str] | None = None, together: bool = False) -> DataFrame:
        """Replace a table in full, or only the given dates of it, for readers of this build; return it re-read.

        Date-partitioned tables are range-partitioned on (date, name) before
        the write, so each task writes a contiguous, sorted slice of few
        dates (a heavy date is split by the sampling) instead of one file per
        date per task.  Rows that already lie ``together`` by date, as those read
        from another date-partitioned table do, are sorted where they are instead;
        this shuffles nothing and keeps about as many files.  Bounded tables are
        written as one sorted file after a shuffle into one partition, so the work
        before it stays parallel.
        """
        kind, sort_cols = LAYOUT[name]
        part = uuid.uuid4().hex  # a table may be written twice in one build
        if kind == "single":
            laid = df.repartition(1).sortWithinPartitions(*sort_cols)
        else:
            laid = (df if together else df.repartitionByRange(*sort_cols)).sortWithinPartitions(*sort_cols)
        if kind == "date":
            seen = Observation("dates")
            laid = laid.observe(seen, F.collect_set(F.col("event_date").cast("string")).alias("dates"))
            with short_lived_shuffles(self.spark):
                laid.withColumn("release", F.lit(part)).write.mode("append").partitionBy(
                    "event_date", "release").parquet(self.base(name), compression=COMPRESSION)
            written = dict.fromkeys(seen.get["dates"], part)
        else:
            with short_lived_shuffles(self.spark):
                laid.write.parquet(f"{self.base(name)}/release={part}", compression=COMPRESSION)
            written = {"": part}
        before = self.tables[name]["parts"] if dates is not None else {}
        kept = {date: release for date, release in before.items() if date not in dates}
        # Partition columns come last when the files are read.
        last = ["event_date"] if kind == "date" else []
        schema = df.select(*[c for c in df.columns if c not in last], *last).schema
        self.tables[name] = {"schema": schema.jsonValue(), "parts": kept | written}
        self._frames.pop(name, None)
        return self.read(name)

    def publish(self) -> None:
        """Make this build the current release."""
        self.place += 1
        self._add({"place": self.place, "release": self.release, "tables": self.tables, "dates": sorted(self.dates)})

    def _add(self, record: dict) -> None:
        row = self.spark.createDataFrame([(json.dumps(record),)], _NO_RECORDS)
        row.coalesce(1).write.mode("append").text(self._records_path)
        self.register()


def roll_back(spark: SparkSession, root: str, release: str) -> Published:
    """Make an earlier release current again, without building anything."""
    now = Build(spark, root)
    rows = spark.read.text(f"{now.root}/_releases").where(F.get_json_object("value", "$.release") == release)
    found = rows.first()
    if not found:
        raise ValueError(f"no release {release} under {root}")
    record = json.loads(found.value)
    now.release, now.tables, now.dates = release, record["tables"], record["dates"]
    now.publish()
    return Published(spark, root)


def erase_from_releases(spark: SparkSession, root: str, players: DataFrame) -> None:
    """Remove all rows of ``players`` (user_pseudo_id) from the tables of every release, earlier ones included.

    Only folders that hold such rows are written again.
    """
    now = Published(spark, root)
    for name in now.tables:
        schema = now.schema(name)
        if "user_pseudo_id" not in schema.names:
            continue
        keys = ["event_date", "release"] if LAYOUT[name][0] == "date" else ["release"]
        stored = T.StructType([*schema.fields, T.StructField("release", T.StringType())])
        rows = spark.read.schema(stored).parquet(now.base(name))
        touched = materialize(rows.join(players, "user_pseudo_id", "left_semi").select(*keys).distinct())
        rest = materialize(rows.join(touched, keys, "left_semi").join(players, "user_pseudo_id", "left_anti")
                           .select(stored.names))
        rest.repartitionByRange(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *keys).parquet(now.base(name), compression=COMPRESSION)
        for row in touched.join(rest.select(*keys).distinct(), keys, "left_anti").collect():
            folder = "/".join(f"{key}={row[key]}" for key in keys)
            nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in keys]))
            nothing.write.mode("overwrite").parquet(f"{now.base(name)}/{folder}")
