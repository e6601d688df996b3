"""Accept or reject activity files while their decoded messages arrive.

One file's messages may be spread over several micro-batches and repeated
rows may arrive in different ones. Each micro-batch logs mergeable pieces per
(file, record timestamp) - non-record messages and records without a
timestamp share the file's NULL-timestamp group: the smallest athlete id,
whether any row is a decode error, the session start with its position, the
first lap start with its position, and the smallest and largest record
position. The read-out merges the pieces, so no streaming state is kept.
Copies repeat a position, so they change none of these values and never make
a timestamp look repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from stridelake import schemas
from stridelake.functions.ids import activity_id_of
from stridelake.operators.store import quarantine, run_timestamp
from stridelake.sources.tables import TrainingStore
from stridelake.streaming.common import compact, epoch_log_sink, merged_rows, read_stream, run_available

STATE = StructType([
    StructField("path", StringType()), StructField("timestamp", TimestampNTZType()),
    StructField("athlete_id", LongType()), StructField("has_error", BooleanType()),
    StructField("session_seq", IntegerType()), StructField("session_start", TimestampNTZType()),
    StructField("lap_seq", IntegerType()), StructField("lap_start", TimestampNTZType()),
    StructField("lo", IntegerType()), StructField("hi", IntegerType())])
KEY = ["path", "timestamp"]


def _pieces(messages: DataFrame) -> DataFrame:
    is_record = F.col("kind") == "record"
    carried = (F.col("kind") == "session") & F.array_contains("present", "start_time")
    lap_seq = F.when(F.col("kind") == "lap", F.col("msg_seq"))
    return messages.groupBy("path", F.when(is_record, F.col("timestamp")).alias("timestamp")).agg(
        F.min("athlete_id").alias("athlete_id"),
        F.max(F.col("error").isNotNull()).alias("has_error"),
        F.max(F.when(carried, F.col("msg_seq"))).alias("session_seq"),
        F.max_by("start_time", F.when(carried, F.col("msg_seq"))).alias("session_start"),
        F.min(lap_seq).alias("lap_seq"),
        F.min_by("start_time", lap_seq).alias("lap_start"),
        F.min(F.when(is_record, F.col("msg_seq"))).alias("lo"),
        F.max(F.when(is_record, F.col("msg_seq"))).alias("hi"))


def _merged(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*KEY).agg(
        F.min("athlete_id").alias("athlete_id"), F.max("has_error").alias("has_error"),
        F.max("session_seq").alias("session_seq"), F.max_by("session_start", "session_seq").alias("session_start"),
        F.min("lap_seq").alias("lap_seq"), F.min_by("lap_start", "lap_seq").alias("lap_start"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("epoch").alias("epoch"))


def update_file_state(spark: SparkSession, messages_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None, compact_after: int = 20) -> None:
    stream = read_stream(spark, messages_path, schemas.FIT_MESSAGES, max_files_per_trigger)
    log_dir = os.path.join(state_dir, "log")
    log = epoch_log_sink(log_dir)
    run_available(stream, lambda batch, epoch_id: log(_pieces(batch), epoch_id), os.path.join(state_dir, "checkpoint"), "append")
    compact(spark, log_dir, KEY, STATE, min_new_epochs=compact_after, merge=_merged)


def current_verdicts(spark: SparkSession, state_dir: str) -> DataFrame:
    pieces = merged_rows(spark, os.path.join(state_dir, "log"), STATE, _merged)
    files = pieces.groupBy("path").agg(
        F.min("athlete_id").alias("athlete_id"),
        F.max("has_error").alias("has_error"),
        F.max_by("session_start", "session_seq").alias("session_start"),
        F.min_by("lap_start", "lap_seq").alias("lap_start"),
        F.max(F.col("timestamp").isNotNull() & (F.col("lo") < F.col("hi"))).alias("_repeat"))
    activity_id = F.coalesce(activity_id_of(F.col("session_start")), activity_id_of(F.col("lap_start")))
    reason = (F.when(F.col("has_error"), F.lit("decode_error"))
              .when(F.col("activity_id").isNull(), F.lit("no_id"))
              .when(F.col("_repeat"), F.lit("repeated_timestamp")))
    return (files.withColumn("activity_id", activity_id)
            .select("path", "athlete_id", "activity_id",
                    F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                    reason.alias("reason")))


def streaming_file_validation(spark: SparkSession, messages_path: str, state_dir: str,
                              max_files_per_trigger: int | None = None, store: TrainingStore | None = None) -> DataFrame:
    """The verdict on every file seen so far. With a ``store``, rejected files are quarantined there, once per path."""
    update_file_state(spark, messages_path, state_dir, max_files_per_trigger)
    verdicts = current_verdicts(spark, state_dir)
    if store:
        rejected = verdicts.where("status = 'rejected'").select(F.lit("activity").alias("source"), "path", "athlete_id", "reason")
        quarantine(store, spark, rejected, run_timestamp())
    return verdicts
