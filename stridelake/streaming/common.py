"""Shared pieces of the streaming jobs: file-stream sources, an idempotent
epoch log sink and its read-out.

A streaming aggregation in update mode emits, per micro-batch, the new
value of every key the batch touched. The sink writes that output to
``<log>/epoch=<id>`` with overwrite, so a replayed batch rewrites the same
folder instead of adding rows; the current value of a key is its row in the
latest epoch that emitted it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.sources.tables import empty_frame, path_exists


def stream_path(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or a glob: a single file becomes a glob
    that matches only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = os.path.split(path.rstrip("/"))
        return os.path.join(head, f"[{name[0]}]{name[1:]}")
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def epoch_log_sink(log_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"epoch={epoch_id}"))
    return write


def run_available(df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the
    source's limits make, then stop. The checkpoint records progress, so the
    next call resumes where this one ended."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def list_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The N of every ``<prefix>N`` subfolder of ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _snapshots(log_dir: str) -> str:
    return log_dir.rstrip("/") + "_snapshots"


def _log_rows(spark: SparkSession, log_dir: str, schema) -> DataFrame | None:
    """Rows of the newest snapshot plus the epochs written after it, with ``epoch``."""
    epochs = list_numbers(spark, log_dir, "epoch=")
    snaps = list_numbers(spark, _snapshots(log_dir), "upto=")
    upto = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.parquet(os.path.join(_snapshots(log_dir), f"upto={upto}")))
    if any(e > upto for e in epochs):
        parts.append(spark.read.parquet(log_dir).where(F.col("epoch") > upto))
    if not parts:
        return None
    columns = [f.name for f in schema.fields] + ["epoch"]
    out = parts[0].select(*columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*columns))
    return out


def _latest(rows: DataFrame, key: list[str], schema) -> DataFrame:
    value_cols = [f.name for f in schema.fields if f.name not in key] + ["epoch"]
    latest = F.max_by(F.struct(*value_cols), F.col("epoch"))
    return rows.groupBy(*key).agg(latest.alias("_v")).select(*key, "_v.*")


def _latest_of_owner(rows: DataFrame, owner: list[str]) -> DataFrame:
    last = rows.groupBy(*owner).agg(F.max("epoch").alias("epoch"))
    return rows.join(last, owner + ["epoch"], "left_semi")


def latest_per_key(spark: SparkSession, log_dir: str, key: list[str], schema) -> DataFrame:
    """The current row of every key in an epoch log."""
    rows = _log_rows(spark, log_dir, schema)
    if rows is None:
        return empty_frame(spark, schema)
    return _latest(rows, key, schema).select(*[f.name for f in schema.fields])


def merged_rows(spark: SparkSession, log_dir: str, schema, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """An epoch log of partial results, put together by ``merge``."""
    rows = _log_rows(spark, log_dir, schema)
    return empty_frame(spark, schema) if rows is None else merge(rows)


def latest_epoch_rows(spark: SparkSession, log_dir: str, owner: list[str], schema) -> DataFrame:
    """All rows that an owner key (e.g. an activity) emitted in its latest
    epoch: for outputs where one owner emits several rows at a time."""
    rows = _log_rows(spark, log_dir, schema)
    if rows is None:
        return empty_frame(spark, schema)
    return _latest_of_owner(rows, owner).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, log_dir: str, key: list[str], schema, owner: bool = False,
            min_new_epochs: int = 1, merge: Callable[[DataFrame], DataFrame] | None = None) -> bool:
    """Write the current rows as a snapshot ``<log>_snapshots/upto=<epoch>``
    once at least ``min_new_epochs`` epochs were logged after the newest
    snapshot; read-outs then read that snapshot plus later epochs only. A log
    of partial results names the ``merge`` that puts them together.
    Nothing is deleted: older epochs and snapshots are simply no longer read."""
    epochs = list_numbers(spark, log_dir, "epoch=")
    snaps = list_numbers(spark, _snapshots(log_dir), "upto=")
    upto = snaps[-1] if snaps else -1
    newer = [e for e in epochs if e > upto]
    if len(newer) < min_new_epochs:
        return False
    rows = _log_rows(spark, log_dir, schema)
    if merge:
        current = merge(rows)
    else:
        current = _latest_of_owner(rows, key) if owner else _latest(rows, key, schema)
    current.write.mode("overwrite").parquet(os.path.join(_snapshots(log_dir), f"upto={newer[-1]}"))
    return True
