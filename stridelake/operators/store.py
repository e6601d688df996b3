"""Insert-if-absent appends into the training store, and whole ingest runs.

An activity is all or nothing: its laps and samples are appended first,
each skipping keys already stored, and its activities row last, as the
commit mark. A run that dies between the appends leaves samples without an
activity row; the next run re-appends nothing that is already there and
then commits the activity. The batch being appended is materialised
(checkpointed) first, so the decision does not change while the store grows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake import schemas
from stridelake.operators import activity_files as af
from stridelake.functions.periods import ntz_literal
from stridelake.session import shared_dir
from stridelake.sources import sleep as sl
from stridelake.sources.tables import TrainingStore

ACTIVITY_KEY = ["athlete_id", "activity_id"]
SLEEP_KEY = ["athlete_id", "sleep_id"]
NORMALIZED_ACTIVITY_COLUMNS = ["source_path"] + [f.name for f in schemas.ACTIVITY_COLUMNS.fields]
SLEEP_MEASURE_COLUMNS = [f.name for f in schemas.SLEEP_MEASURES.fields]


def run_timestamp() -> dt.datetime:
    """The run's ingest time, UTC wall clock, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _ts(value: dt.datetime):
    return ntz_literal(value)


@dataclass
class ActivityBatch:
    """All per-file results of one batch of decoded messages.

    With ``materialize`` (the default) the per-file table (merged header,
    status and reason; one row per file) is built once and checkpointed to
    the shared folder, and every later step (duplicate check, normalisation,
    numbering) reads it instead of re-aggregating the message table. Jobs
    that use the verdicts only once skip the checkpoint.
    """

    messages: DataFrame
    headers: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, messages: DataFrame, materialize: bool = True) -> "ActivityBatch":
        headers = af.activity_headers(messages)
        verdicts = af.validate_activity_files(messages, headers)
        if not materialize:
            return cls(messages, headers, verdicts)
        shared_dir(messages.sparkSession)
        per_file = (headers.drop("athlete_id", "activity_id").join(verdicts, "path", "inner")
                    .checkpoint(eager=True))
        header_cols = [c for c in headers.columns]
        verdict_cols = [c for c in verdicts.columns]
        return cls(messages, per_file.select(*header_cols), per_file.select(*verdict_cols))


def file_outcomes(batch: ActivityBatch, stored_activities: DataFrame) -> DataFrame:
    """One row per file of the batch: 'imported', 'duplicate' or 'rejected' (with its reason)."""
    return af.file_outcomes(batch.verdicts, stored_activities).select(
        "path", "athlete_id", "activity_id", "status", "reason")


def _log(store: TrainingStore, outcomes: DataFrame, source: str, now: dt.datetime) -> None:
    store.append(outcomes.select(F.lit(source).alias("source"), "path", "athlete_id", "status", "reason",
                                 _ts(now).alias("run_at")), "ingest_log")


def quarantine(store: TrainingStore, spark: SparkSession, rejected: DataFrame, now: dt.datetime) -> None:
    """Record rejected files with their reasons, once per (source, path)."""
    known = store.read(spark, "quarantine").select("source", "path")
    new = rejected.join(known, ["source", "path"], "left_anti").withColumn("quarantined_at", _ts(now))
    store.append(new, "quarantine")


def append_new_activities(spark: SparkSession, messages: DataFrame, store: TrainingStore,
                          now: dt.datetime | None = None) -> DataFrame:
    """Append the batch's new activities with their laps and samples; return
    the appended activity rows (normalised columns). Every file's outcome is
    logged in ``ingest_log`` and rejected files are quarantined."""
    now = now or run_timestamp()
    shared_dir(spark)
    store.create_tables(spark)
    batch = ActivityBatch.of(messages)
    # One row per file, materialised: the decisions must not change while the store grows.
    outcomes = file_outcomes(batch, store.read(spark, "activity_store")).checkpoint(eager=True)
    _log(store, outcomes, "activity", now)
    rejected = outcomes.where(F.col("status") == "rejected").select(
        F.lit("activity").alias("source"), "path", "athlete_id", "reason")
    quarantine(store, spark, rejected, now)

    imported = outcomes.where(F.col("status") == "imported").select("path")
    # Built only from checkpointed per-file tables, so it stays the same while the store grows.
    new = (af.normalize_activities(batch.headers, batch.verdicts)
           .join(imported.withColumnRenamed("path", "source_path"), "source_path", "left_semi"))
    imported_verdicts = batch.verdicts.join(imported, "path", "left_semi")

    laps = af.normalize_laps(batch.messages, imported_verdicts)
    lap_keys = store.read(spark, "lap_store").select(*ACTIVITY_KEY, "lap_number")
    store.append(laps.join(lap_keys, ACTIVITY_KEY + ["lap_number"], "left_anti")
                 .withColumn("ingested_at", _ts(now)), "lap_store")

    records = af.normalize_records(batch.messages, imported_verdicts)
    # Only samples of the activities being imported can collide. Their id
    # range (two numbers from the small materialised batch) is pushed into
    # the sample scan, and the semi join keeps the anti join small.
    low, high = new.agg(F.min("activity_id"), F.max("activity_id")).first()
    if low is not None:
        sample_keys = (store.read(spark, "sample_store", with_month=True)
                       .where(F.col("activity_month").between(low // 100_000_000, high // 100_000_000)
                              & F.col("activity_id").between(low, high))
                       .select(*ACTIVITY_KEY, "record_number")
                       .join(new.select(*ACTIVITY_KEY), ACTIVITY_KEY, "left_semi"))
        store.append(records.join(sample_keys, ACTIVITY_KEY + ["record_number"], "left_anti"), "sample_store")

    stored_now = store.read(spark, "activity_store").select(*ACTIVITY_KEY)
    commit = new.join(stored_now, ACTIVITY_KEY, "left_anti").withColumn("ingested_at", _ts(now))
    store.append(commit, "activity_store")
    return new.select(*NORMALIZED_ACTIVITY_COLUMNS)


def append_late_parts(spark: SparkSession, late: DataFrame, earlier: DataFrame, store: TrainingStore,
                      now: dt.datetime | None = None) -> None:
    """Append the laps and samples of files whose first part is already stored as an activity.

    ``late`` holds the messages that came since, ``earlier`` those that came
    before. Numbers go on where the earlier part ended, so a file that
    arrives in its own order gets the numbers it would have got at once. They
    depend on the messages alone, and stored numbers are skipped: a repeated
    call adds nothing. The activity's own row is never updated.
    """
    files = late.select("path").distinct()
    stored = store.read(spark, "activity_store").select(F.col("source_path").alias("path"), *ACTIVITY_KEY).join(files, "path", "left_semi")
    accepted = stored.withColumn("status", F.lit("accepted"))
    for normalize, number, table in ((af.normalize_laps, "lap_number", "lap_store"), (af.normalize_records, "record_number", "sample_store")):
        before = normalize(earlier, accepted).groupBy("source_path").agg(F.max(number).alias("_before"))
        rows = normalize(late, accepted).join(before, "source_path", "left")
        rows = rows.withColumn(number, F.col(number) + F.coalesce("_before", F.lit(0))).withColumn("ingested_at", _ts(now or run_timestamp()))
        known = store.read(spark, table).select(*ACTIVITY_KEY, number).join(stored.select(*ACTIVITY_KEY), ACTIVITY_KEY, "left_semi")
        store.append(rows.join(known, [*ACTIVITY_KEY, number], "left_anti"), table)


def run_summary(spark: SparkSession, store: TrainingStore, run_at: dt.datetime | None = None) -> DataFrame:
    """Files per (source, status) of the run logged at ``run_at`` (the latest run when None)."""
    log = store.read(spark, "ingest_log")
    if run_at is None:
        latest = log.agg(F.max("run_at").alias("run_at"))
        log = log.join(latest, "run_at", "left_semi")
    else:
        log = log.where(F.col("run_at") == _ts(run_at))
    return log.groupBy("source", "status").agg(F.count_distinct("path").alias("files"))


def ingest_activity_files(spark: SparkSession, fit_files: DataFrame, messages: DataFrame,
                          store: TrainingStore, now: dt.datetime | None = None) -> DataFrame:
    """Whole activity ingest of the picked files; returns the stored activities
    after the run. The run's outcome per file is in ``ingest_log`` (see
    ``run_summary``); a picked file without any decoded message is rejected."""
    now = now or run_timestamp()
    picked = af.discover_activity_files(fit_files).select("path", "athlete_id")
    append_new_activities(spark, messages.join(picked.select("path"), "path", "left_semi"), store, now)
    silent = (picked.join(messages.select("path"), "path", "left_anti")
              .select("path", "athlete_id", F.lit("rejected").alias("status"), F.lit("no_messages").alias("reason")))
    _log(store, silent, "activity", now)
    quarantine(store, spark, silent.select(F.lit("activity").alias("source"), "path", "athlete_id", "reason"), now)
    return store.read(spark, "activity_store")


def new_nights(checked: DataFrame, stored_sleep: DataFrame) -> DataFrame:
    """Accepted nights whose key is not stored, one per key from the smallest path."""
    nights = sl.nights_of(checked).join(stored_sleep.select(*SLEEP_KEY), SLEEP_KEY, "left_anti")
    best = F.min_by(F.struct(*SLEEP_MEASURE_COLUMNS, F.col("path").alias("source_path")), F.col("path"))
    return nights.groupBy(*SLEEP_KEY).agg(best.alias("_n")).select(*SLEEP_KEY, "_n.*")


def append_new_sleep(spark: SparkSession, sleep_files: DataFrame, store: TrainingStore,
                     now: dt.datetime | None = None) -> DataFrame:
    """Append the newly landed nights; stored nights are never updated."""
    now = now or run_timestamp()
    shared_dir(spark)
    store.create_tables(spark)
    # Parsed once: rejections, new nights and the outcome log all read it.
    checked = sl.checked_documents(sleep_files).checkpoint(eager=True)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        F.lit("sleep").alias("source"), "path", "athlete_id", "reason")
    quarantine(store, spark, rejected, now)
    new = new_nights(checked, store.read(spark, "sleep_store")).checkpoint(eager=True)
    won = new.select(F.col("source_path").alias("path"), F.lit(True).alias("_won"))
    outcomes = (checked.select("path", "athlete_id", "reason").join(won, "path", "left")
                .withColumn("status", F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                            .when(F.col("_won"), F.lit("imported")).otherwise(F.lit("duplicate"))))
    _log(store, outcomes, "sleep", now)
    store.append(new.withColumn("ingested_at", _ts(now)), "sleep_store")
    return new


def ingest_sleep_files(spark: SparkSession, sleep_files: DataFrame, store: TrainingStore,
                       now: dt.datetime | None = None) -> DataFrame:
    append_new_sleep(spark, sleep_files, store, now)
    return store.read(spark, "sleep_store")


def ingest_summary(fit_files: DataFrame, messages: DataFrame, stored_activities: DataFrame,
                   sleep_files: DataFrame, stored_sleep: DataFrame) -> DataFrame:
    """Files of one run by source and outcome; all six rows, zeros included.

    Computed without writing: the outcome each file would get from a run
    over the current tables. Paths are unique per source (picked files are
    listed once, sleep documents are de-duplicated by path), so a
    conditional count per outcome counts distinct files.
    """
    picked = af.discover_activity_files(fit_files).select("path")
    batch = ActivityBatch.of(messages.join(picked, "path", "left_semi"))
    per_file = file_outcomes(batch, stored_activities).select("path", "status")
    activity = (picked.join(per_file, "path", "left")
                .select(F.lit("activity").alias("source"), "path",
                        F.coalesce(F.col("status"), F.lit("rejected")).alias("status")))
    checked = sl.checked_documents(sleep_files).checkpoint(eager=True)
    winners = new_nights(checked, stored_sleep).select(F.col("source_path").alias("path"),
                                                       F.lit(True).alias("_won"))
    sleep = (checked.select("path", "reason").join(winners, "path", "left")
             .select(F.lit("sleep").alias("source"), "path",
                     F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                      .when(F.col("_won"), F.lit("imported")).otherwise(F.lit("duplicate")).alias("status")))
    # One marker row per source keeps a source with no file in the result.
    markers = (activity.sparkSession.range(1)
               .select(F.explode(F.array(F.lit("activity"), F.lit("sleep"))).alias("source"),
                       F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("status")))
    outcomes = activity.unionByName(sleep).unionByName(markers)
    statuses = ("imported", "duplicate", "rejected")
    counts = outcomes.groupBy("source").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses])
    cells = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("files"))
                      for s in statuses])
    return counts.select("source", F.inline(cells))
