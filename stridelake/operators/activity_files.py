"""From decoded activity-file messages to accepted files and normalised rows.

Every step here is per file, and a file is bounded in size, so no group can
grow with the data. A file decoded twice repeats all its rows; the steps are
written so that such copies change nothing without a de-duplication pass
over the whole message table:

* file statistics (smallest athlete id, decode error) are min/max
  aggregates, combined map-side before the shuffle;
* the header merge reads only session and lap messages, a small fraction
  of the table, and picks values by message position;
* a repeated timestamp is two *different* positions with one timestamp
  (min != max), which copies cannot fake;
* only the laps and records being numbered are de-duplicated, by an
  aggregate on (file, position) that collapses copies map-side before the
  shuffle, so even a file decoded many times reaches its numbering window
  as one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.ids import activity_id_of
from stridelake.schemas import SESSION_FIELDS

# Record fields that make a record worth keeping when the message carries any of them.
KEPT_RECORD_FIELDS = ("timestamp", "heart_rate", "cadence", "distance", "power",
                      "enhanced_speed", "enhanced_altitude")


# Merged session fields of a header, in output order.
HEADER_FIELDS = ("start_time", "sport", "total_distance", "total_elapsed_time", "total_timer_time",
                 "total_calories", "avg_heart_rate", "max_heart_rate", "avg_running_cadence", "total_ascent",
                 "total_descent", "num_laps", "unknown_193", "unknown_192")


def file_name(path: Column) -> Column:
    """The part of a path after its last '/' (linear time, no regular expression)."""
    return F.substring_index(path, "/", -1)


def discover_activity_files(fit_files: DataFrame) -> DataFrame:
    """Landed files the ingest picks up: names ending in '.fit' (case-sensitive),
    not starting with '_' or '.', and not empty."""
    name = file_name(F.col("path"))
    picked = (name.endswith(".fit") & ~name.startswith("_") & ~name.startswith(".")
              & (F.col("size_bytes") > 0))
    return fit_files.where(picked).select("path", "athlete_id", "size_bytes", "landed_at")


def activity_headers(msgs: DataFrame) -> DataFrame:
    """One header per file: each session field from the last session message
    that carries it (even when its value is NULL), the activity id from the
    merged start, else from the first lap's start."""
    is_session = F.col("kind") == "session"
    merged = []
    for name, _ in SESSION_FIELDS:
        carried_at = F.when(is_session & F.array_contains("present", name), F.col("msg_seq"))
        merged.append(F.max_by(F.col(name), carried_at).alias(name))
    first_lap_start = F.min_by(F.col("start_time"), F.when(F.col("kind") == "lap", F.col("msg_seq")))
    stats = msgs.groupBy("path").agg(
        F.min("athlete_id").alias("athlete_id"),
        F.max(F.col("error").isNotNull()).alias("_has_error"))
    sessions = (msgs.where(F.col("kind").isin("session", "lap"))
                .groupBy("path").agg(*merged, first_lap_start.alias("_lap_start")))
    agg = stats.join(sessions, "path", "left")
    session_id = activity_id_of(F.col("start_time"))
    lap_id = activity_id_of(F.col("_lap_start"))
    return agg.select(
        "path", "athlete_id",
        F.coalesce(session_id, lap_id).alias("activity_id"),
        F.when(session_id.isNotNull(), F.lit("session"))
         .when(lap_id.isNotNull(), F.lit("lap")).alias("id_source"),
        *HEADER_FIELDS, "_has_error")


def repeated_timestamp_files(msgs: DataFrame) -> DataFrame:
    """Paths where two distinct record messages carry the same timestamp."""
    records = msgs.where((F.col("kind") == "record") & F.col("timestamp").isNotNull())
    return (records.groupBy("path", "timestamp")
            .agg(F.min("msg_seq").alias("_lo"), F.max("msg_seq").alias("_hi"))
            .where(F.col("_lo") < F.col("_hi")).select("path").distinct())


def validate_activity_files(msgs: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Accepted or rejected, with the first reason that applies:
    decode_error, no_id, repeated_timestamp."""
    headers = activity_headers(msgs) if headers is None else headers
    repeats = repeated_timestamp_files(msgs).withColumn("_repeat", F.lit(True))
    joined = headers.join(repeats, "path", "left")
    reason = (F.when(F.col("_has_error"), F.lit("decode_error"))
              .when(F.col("activity_id").isNull(), F.lit("no_id"))
              .when(F.col("_repeat").isNotNull(), F.lit("repeated_timestamp")))
    return joined.select("path", "athlete_id", "activity_id",
                         F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                         reason.alias("reason"))


def accepted_files(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("status") == "accepted").select("path", "athlete_id", "activity_id")


def normalize_activities(headers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The activities row of every accepted file (before duplicate checks)."""
    acc = accepted_files(verdicts).select("path")
    return headers.join(acc, "path", "left_semi").select(
        F.col("path").alias("source_path"), "athlete_id", "activity_id", "sport",
        F.when(F.col("id_source") == "session", F.col("start_time")).alias("start_time_gmt"),
        F.col("total_distance").alias("distance_m"),
        F.col("total_elapsed_time").alias("total_elapsed_time_s"),
        F.col("total_timer_time").alias("total_timer_time_s"),
        F.col("total_calories").alias("calories"),
        F.col("avg_heart_rate").alias("avg_hr"), F.col("max_heart_rate").alias("max_hr"),
        F.col("avg_running_cadence").alias("avg_cadence"), "num_laps",
        "total_ascent", "total_descent",
        F.col("unknown_193").alias("workout_rpe"), F.col("unknown_192").alias("workout_feel"))


def _numbered(msgs: DataFrame, files: DataFrame, kind_filter: Column, columns: list[str],
              number_col: str) -> DataFrame:
    """Messages of the given files, one per position, numbered from 1 in file
    order. Copies of a message share their position, hence their dense rank; one
    of them is kept. Messages of other files go first, and everything after
    the join works within a path, so full rows are shuffled once."""
    w = Window.partitionBy("path").orderBy("msg_seq")
    picked = msgs.where(kind_filter).select("path", "msg_seq", *columns).join(files, "path", "inner")
    numbered = picked.select("*", F.dense_rank().over(w).alias(number_col), F.lag("msg_seq").over(w).alias("_before"))
    return numbered.where(F.col("_before").isNull() | (F.col("_before") != F.col("msg_seq"))).drop("_before")


def normalize_laps(msgs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Numbered laps of accepted files, stamped with the file's activity id."""
    fields = ["start_time", "total_distance", "total_elapsed_time", "total_timer_time", "avg_heart_rate",
              "max_heart_rate", "total_calories", "lap_trigger"]
    laps = _numbered(msgs, accepted_files(verdicts), F.col("kind") == "lap", fields, "lap_number")
    return laps.select(
        F.col("path").alias("source_path"), "athlete_id", "activity_id", "lap_number",
        F.col("start_time").alias("start_time_gmt"), F.col("total_distance").alias("distance_m"),
        F.col("total_elapsed_time").alias("total_elapsed_time_s"),
        F.col("total_timer_time").alias("total_timer_time_s"),
        F.col("avg_heart_rate").alias("avg_hr"), F.col("max_heart_rate").alias("max_hr"),
        F.col("total_calories").alias("calories"), "lap_trigger")


def normalize_records(msgs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Numbered samples of accepted files; a record carrying none of the kept
    fields is dropped before numbering (a carried NULL still counts)."""
    kept = F.arrays_overlap(F.col("present"), F.array(*[F.lit(n) for n in KEPT_RECORD_FIELDS]))
    records = _numbered(msgs, accepted_files(verdicts), (F.col("kind") == "record") & F.coalesce(kept, F.lit(False)),
                        list(KEPT_RECORD_FIELDS), "record_number")
    return records.select(
        F.col("path").alias("source_path"), "athlete_id", "activity_id", "timestamp",
        "record_number", "heart_rate", "cadence", "power", "distance",
        F.col("enhanced_speed").alias("speed"), F.col("enhanced_altitude").alias("altitude"))


def file_outcomes(verdicts: DataFrame, stored_activities: DataFrame) -> DataFrame:
    """Every file's outcome: 'rejected' (with its reason) when validation
    rejects it; else 'imported' for the smallest path (byte order) of each
    activity key not yet stored, and 'duplicate' for every other file. Only
    the key decides, never content."""
    key = ["athlete_id", "activity_id"]
    stored = stored_activities.select(*key).distinct().withColumn("stored", F.lit(True))
    # The first path per key by a partial aggregate, not a window: many copies
    # of one activity then never gather in one task.
    first = accepted_files(verdicts).groupBy(*key).agg(F.min("path").alias("_first"))
    joined = (verdicts.join(stored, key, "left").join(first, key, "left")
              .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))
    status = (F.when(F.col("status") == "rejected", F.lit("rejected"))
              .when(~F.col("stored") & (F.col("path") == F.col("_first")), F.lit("imported"))
              .otherwise(F.lit("duplicate")))
    return joined.select("path", *key, "stored", status.alias("status"), "reason")


def dedupe_activity_batch(verdicts: DataFrame, stored_activities: DataFrame) -> DataFrame:
    """'imported' or 'duplicate' for every accepted file."""
    return (file_outcomes(verdicts, stored_activities).where(F.col("status") != "rejected")
            .select("path", "athlete_id", "activity_id", "stored", "status"))
