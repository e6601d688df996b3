"""Incremental, restartable ingest of landed activity and sleep files.

Micro-batches only stage what arrives, one folder per epoch that a replay
overwrites. Once the available input is drained, one append runs over
everything staged and not yet settled, exactly as the batch ingest would: so
the smallest path of an activity wins however the files were split, and the
store gets few files. Messages whose file is not in the listing yet stay
staged until it is. A file that goes on arriving after it was settled is judged
anew from all its messages, or, once it is a stored activity, gets the laps and
samples that were missing; its own row stays as the first part made it. What
is settled is recorded last; a run that stops before is repeated by the next
one, and every append skips stored keys.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake import schemas
from stridelake.operators import activity_files as af
from stridelake.operators import store
from stridelake.session import shared_dir
from stridelake.sources.tables import TrainingStore, empty_frame, path_exists
from stridelake.streaming.common import epoch_log_sink, list_numbers, read_stream, run_available

APPENDED_COLUMNS = ["source", "athlete_id", "item_key", "source_path"]


def _settle(spark: SparkSession, folder: str, schema: StructType, append: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Hand ``append`` all staged rows that are not settled, and what earlier runs settled of the same paths;
    the rows it returns stay staged.

    ``<folder>/settled/upto=E/step=K`` holds the rows still waiting after the
    K-th run over the epochs up to E.
    """
    epochs = list_numbers(spark, f"{folder}/staged", "epoch=")
    if not epochs:
        return
    finished = [(e, k) for e in list_numbers(spark, f"{folder}/settled", "upto=")
                for k in list_numbers(spark, f"{folder}/settled/upto={e}", "step=")
                if path_exists(spark, f"{folder}/settled/upto={e}/step={k}/_SUCCESS")]
    upto, step = max(finished, default=(-1, -1))
    paths = [f"{folder}/staged/epoch={e}" for e in epochs if e > upto]
    if finished:
        paths.append(f"{folder}/settled/upto={upto}/step={step}")
    arrived = spark.read.schema(schema).parquet(*paths)
    waiting = append(arrived, _settled_before(spark, f"{folder}/staged", schema, [e for e in epochs if e <= upto], arrived))
    following = step + 1 if epochs[-1] == upto else 0
    waiting.write.mode("overwrite").parquet(f"{folder}/settled/upto={epochs[-1]}/step={following}")


def _settled_before(spark: SparkSession, staged: str, schema: StructType, epochs: list[int], arrived: DataFrame) -> DataFrame:
    """Rows of earlier epochs whose path has arrived again. Only paths are read to find the epochs that hold any."""
    if not epochs:
        return empty_frame(spark, schema)
    again = arrived.select("path").distinct()
    holding = (spark.read.parquet(staged).where(F.col("epoch") <= epochs[-1]).select("path", "epoch")
               .join(again, "path", "left_semi").select("epoch").distinct().collect())
    if not holding:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*(f"{staged}/epoch={r['epoch']}" for r in holding)).join(again, "path", "left_semi")


def ingest_available(spark: SparkSession, fit_files_path: str, messages_path: str, sleep_files_path: str,
                     target: TrainingStore, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every landed file not yet processed, then stop."""
    def append_activities(messages: DataFrame, earlier: DataFrame) -> DataFrame:
        listed = spark.read.schema(schemas.FIT_FILES).parquet(fit_files_path)
        picked = af.discover_activity_files(listed).select("path")
        arrived = messages.join(picked, "path", "left_semi")
        stored = target.read(spark, "activity_store").select(F.col("source_path").alias("path"))
        # One row for each file that is a stored activity and has got more messages; kept, as the store is about to grow.
        going_on = earlier.select("path").distinct().join(stored, "path", "left_semi").checkpoint(eager=True)
        if not going_on.isEmpty():
            before = earlier.join(going_on, "path", "left_semi")
            late = arrived.join(going_on, "path", "left_semi").join(before.select("path", "msg_seq"), ["path", "msg_seq"], "left_anti")
            store.append_late_parts(spark, late, before, target)
        whole = arrived.unionByName(earlier.join(picked, "path", "left_semi")).join(going_on, "path", "left_anti")
        store.append_new_activities(spark, whole, target)
        return messages.join(listed, "path", "left_anti")

    def append_nights(documents: DataFrame, earlier: DataFrame) -> DataFrame:
        store.append_new_sleep(spark, documents, target)
        return documents.limit(0)

    shared_dir(spark)
    for name, path, schema, append in (("activities", messages_path, schemas.FIT_MESSAGES, append_activities),
                                       ("sleep", sleep_files_path, schemas.SLEEP_FILES, append_nights)):
        folder = os.path.join(state_dir, name)
        run_available(read_stream(spark, path, schema, max_files_per_trigger), epoch_log_sink(f"{folder}/staged"),
                      f"{folder}/checkpoint", output_mode="append")
        _settle(spark, folder, schema, append)


def appended_items(spark: SparkSession, target: TrainingStore) -> DataFrame:
    """Every activity and night the store's own appends added."""
    acts = target.read_appended(spark, "activity_store").select(
        F.lit("activity").alias("source"), "athlete_id", F.col("activity_id").alias("item_key"), "source_path")
    nights = target.read_appended(spark, "sleep_store").select(
        F.lit("sleep").alias("source"), "athlete_id",
        F.date_format("sleep_id", "yyyyMMdd").cast("long").alias("item_key"), "source_path")
    return acts.unionByName(nights)


def incremental_ingest(spark: SparkSession, fit_files_path: str, messages_path: str, sleep_files_path: str,
                       target: TrainingStore, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    ingest_available(spark, fit_files_path, messages_path, sleep_files_path, target, state_dir,
                     max_files_per_trigger)
    return appended_items(spark, target)
