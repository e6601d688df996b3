"""Reading the landed and stored tables, and the append-only training store."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    A declared schema keeps the scan free of inference and lets Catalyst
    prune columns and push filters into the Parquet reader.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema``, planned entirely in the JVM."""
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


SORT_KEYS = {
    "sample_store": ["athlete_id", "activity_id", "record_number"],
    "lap_store": ["athlete_id", "activity_id", "lap_number"],
}
# Tables the store partitions by the activity's start month, yyyyMM, which
# is the activity id (yyyyMMddHHmmss) divided by 10^8.
MONTH_PARTITIONED = ("activity_store", "sample_store", "lap_store")
MONTH = "activity_month"
COMPLETED = [f.name for f in schemas.ACTIVITY_COMPLETIONS.fields if f.name not in ("athlete_id", "activity_id")]


def activity_month(activity_id):
    return (activity_id / F.lit(100_000_000)).cast("int")


@dataclass(frozen=True)
class TrainingStore:
    """The stored activities, laps, samples and nights.

    A table is the union of an optional earlier snapshot,
    ``<seed_dir>/<name>.parquet``, which is only read, and the parts this
    store appended under ``<root>/<name>/``. Appends are plain Parquet
    appends, so a table only ever grows; the activities table is written
    last by an ingest and acts as its commit mark. Activities, samples and
    laps are appended in folders by start month (``activity_month``), so a
    filter on that column prunes whole folders. Activities are read with the
    values that ``activity_completions`` adds where they have none.
    """

    root: str
    seed_dir: str | None = None

    def read(self, spark: SparkSession, name: str, with_month: bool = False) -> DataFrame:
        """The table with its declared columns, plus ``activity_month`` when asked."""
        schema = schemas.TABLES[name]
        columns = [f.name for f in schema.fields]
        parts = []
        if self.seed_dir:
            seed = os.path.join(self.seed_dir, f"{name}.parquet")
            if path_exists(spark, seed):
                parts.append(spark.read.schema(schema).parquet(seed))
        own = os.path.join(self.root, name)
        if path_exists(spark, own):
            parts.append(spark.read.schema(schema).parquet(own))
        if not parts:
            parts.append(empty_frame(spark, schema))
        keep_month = with_month and name in MONTH_PARTITIONED
        out = None
        for part in parts:
            if keep_month and MONTH not in part.columns:
                part = part.withColumn(MONTH, activity_month(F.col("activity_id")))
            part = part.select(*columns, *([MONTH] if keep_month else []))
            out = part if out is None else out.unionByName(part)
        return self._completed(spark, out) if name == "activity_store" else out

    def _completed(self, spark: SparkSession, activities: DataFrame) -> DataFrame:
        if not any(path_exists(spark, path) for path in (os.path.join(self.root, "activity_completions"),
                                                         os.path.join(self.seed_dir or self.root, "activity_completions.parquet"))):
            return activities
        # A value is found once, so each column has at most one per activity.
        found = self.read(spark, "activity_completions").groupBy("athlete_id", "activity_id").agg(*[F.max(c).alias(f"_{c}") for c in COMPLETED])
        return activities.join(found, ["athlete_id", "activity_id"], "left").select(
            *[F.coalesce(c, f"_{c}").alias(c) if c in COMPLETED else c for c in activities.columns])

    STORE_TABLES = ("activity_store", "sample_store", "lap_store", "sleep_store", "quarantine", "ingest_log")

    def create_tables(self, spark: SparkSession) -> None:
        """Create every store table that does not exist yet, empty, with its
        declared schema; existing tables are left as they are."""
        for name in self.STORE_TABLES:
            if not path_exists(spark, os.path.join(self.root, name)):
                self.append(empty_frame(spark, schemas.TABLES[name]), name)

    def read_appended(self, spark: SparkSession, name: str) -> DataFrame:
        """Only the rows this store appended, without the earlier snapshot."""
        own = os.path.join(self.root, name)
        schema = schemas.TABLES[name]
        if not path_exists(spark, own):
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(own).select([f.name for f in schema.fields])

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows; samples and laps are sorted by key within each file so
        that Parquet min/max statistics let key-range filters skip row groups."""
        schema = schemas.TABLES[name]
        out = df.select([c.name for c in schema.fields])
        writer_cols = []
        if name in MONTH_PARTITIONED:
            out = out.withColumn(MONTH, activity_month(F.col("activity_id")))
            writer_cols = [MONTH]
            # Brings a month together, so that not every task writes to every month; large months are split again.
            out = out.hint("rebalance", F.col(MONTH))
        if name in SORT_KEYS:
            out = out.sortWithinPartitions(*writer_cols, *SORT_KEYS[name])
        out.write.mode("append").partitionBy(*writer_cols).parquet(os.path.join(self.root, name))
