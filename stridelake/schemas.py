"""Declared schemas of the landed inputs and the stored tables.

Every table carries ``athlete_id``; it is part of every key.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ATHLETES = _struct(
    ("athlete_id", LongType()), ("handle", StringType()),
    ("hr_zone_edges", ArrayType(IntegerType())),
    ("speed_zone_edges_kmh", ArrayType(DoubleType())),
    ("rpe_scale", IntegerType()), ("home_tz", StringType()),
    ("created_at", TimestampNTZType()),
)

FIT_FILES = _struct(
    ("path", StringType()), ("athlete_id", LongType()),
    ("size_bytes", LongType()), ("landed_at", TimestampNTZType()),
)

# Session, lap and record fields kept from a FIT activity file, by message kind.
SESSION_FIELDS = (
    ("start_time", TimestampNTZType()), ("sport", StringType()),
    ("total_distance", DoubleType()), ("total_elapsed_time", DoubleType()),
    ("total_timer_time", DoubleType()), ("total_calories", DoubleType()),
    ("total_ascent", DoubleType()), ("total_descent", DoubleType()),
    ("avg_heart_rate", DoubleType()), ("max_heart_rate", DoubleType()),
    ("avg_running_cadence", DoubleType()), ("num_laps", IntegerType()),
    ("unknown_193", IntegerType()), ("unknown_192", IntegerType()),
)
LAP_FIELDS = (
    ("start_time", TimestampNTZType()), ("total_distance", DoubleType()),
    ("total_elapsed_time", DoubleType()), ("total_timer_time", DoubleType()),
    ("total_calories", DoubleType()), ("avg_heart_rate", DoubleType()),
    ("max_heart_rate", DoubleType()), ("avg_running_cadence", DoubleType()),
    ("lap_trigger", StringType()),
)
RECORD_FIELDS = (
    ("timestamp", TimestampNTZType()), ("heart_rate", IntegerType()),
    ("cadence", IntegerType()), ("distance", DoubleType()), ("power", IntegerType()),
    ("enhanced_speed", DoubleType()), ("enhanced_altitude", DoubleType()),
)

FIT_MESSAGES = _struct(
    ("athlete_id", LongType()), ("path", StringType()), ("msg_seq", IntegerType()),
    ("kind", StringType()), ("present", ArrayType(StringType())), ("error", StringType()),
    ("start_time", TimestampNTZType()), ("sport", StringType()),
    ("total_distance", DoubleType()), ("total_elapsed_time", DoubleType()),
    ("total_timer_time", DoubleType()), ("total_calories", DoubleType()),
    ("total_ascent", DoubleType()), ("total_descent", DoubleType()),
    ("avg_heart_rate", DoubleType()), ("max_heart_rate", DoubleType()),
    ("avg_running_cadence", DoubleType()), ("num_laps", IntegerType()),
    ("unknown_193", IntegerType()), ("unknown_192", IntegerType()),
    ("lap_trigger", StringType()), ("timestamp", TimestampNTZType()),
    ("heart_rate", IntegerType()), ("cadence", IntegerType()), ("distance", DoubleType()),
    ("power", IntegerType()), ("enhanced_speed", DoubleType()),
    ("enhanced_altitude", DoubleType()),
)

ACTIVITY_COLUMNS = _struct(
    ("athlete_id", LongType()), ("activity_id", LongType()), ("sport", StringType()),
    ("start_time_gmt", TimestampNTZType()), ("distance_m", DoubleType()),
    ("total_elapsed_time_s", DoubleType()), ("total_timer_time_s", DoubleType()),
    ("calories", DoubleType()), ("avg_hr", DoubleType()), ("max_hr", DoubleType()),
    ("avg_cadence", DoubleType()), ("num_laps", IntegerType()),
    ("total_ascent", DoubleType()), ("total_descent", DoubleType()),
    ("workout_rpe", IntegerType()), ("workout_feel", IntegerType()),
)
ACTIVITY_STORE = StructType(ACTIVITY_COLUMNS.fields + [
    StructField("source_path", StringType(), True),
    StructField("ingested_at", TimestampNTZType(), True),
])

SAMPLE_STORE = _struct(
    ("athlete_id", LongType()), ("activity_id", LongType()),
    ("timestamp", TimestampNTZType()), ("record_number", IntegerType()),
    ("heart_rate", IntegerType()), ("cadence", IntegerType()), ("power", IntegerType()),
    ("distance", DoubleType()), ("speed", DoubleType()), ("altitude", DoubleType()),
)

LAP_STORE = _struct(
    ("athlete_id", LongType()), ("activity_id", LongType()), ("lap_number", IntegerType()),
    ("start_time_gmt", TimestampNTZType()), ("distance_m", DoubleType()),
    ("total_elapsed_time_s", DoubleType()), ("total_timer_time_s", DoubleType()),
    ("avg_hr", DoubleType()), ("max_hr", DoubleType()), ("calories", DoubleType()),
    ("lap_trigger", StringType()), ("source_path", StringType()),
    ("ingested_at", TimestampNTZType()),
)

SLEEP_FILES = _struct(
    ("path", StringType()), ("athlete_id", LongType()),
    ("landed_at", TimestampNTZType()), ("body", StringType()),
)

SLEEP_MEASURES = _struct(
    ("total_sleep_seconds", IntegerType()), ("deep_sleep_seconds", IntegerType()),
    ("light_sleep_seconds", IntegerType()), ("rem_sleep_seconds", IntegerType()),
    ("awake_sleep_seconds", IntegerType()), ("avg_sleep_stress", DoubleType()),
    ("overall_score", IntegerType()), ("avg_overnight_hrv", DoubleType()),
    ("resting_heart_rate", IntegerType()),
)
SLEEP_STORE = StructType(
    [StructField("athlete_id", LongType(), True), StructField("sleep_id", DateType(), True)]
    + SLEEP_MEASURES.fields
    + [StructField("source_path", StringType(), True),
       StructField("ingested_at", TimestampNTZType(), True)])

QUARANTINE = _struct(
    ("source", StringType()), ("path", StringType()), ("athlete_id", LongType()),
    ("reason", StringType()), ("quarantined_at", TimestampNTZType()),
)

INGEST_LOG = _struct(
    ("source", StringType()), ("path", StringType()), ("athlete_id", LongType()),
    ("status", StringType()), ("reason", StringType()), ("run_at", TimestampNTZType()),
)

# Values found later for activities that were stored without them.
ACTIVITY_COMPLETIONS = StructType([f for f in ACTIVITY_COLUMNS.fields if f.name in (
    "athlete_id", "activity_id", "sport", "start_time_gmt", "distance_m", "total_elapsed_time_s", "total_timer_time_s", "avg_hr", "max_hr")])

TABLES = {
    "athletes": ATHLETES,
    "fit_files": FIT_FILES,
    "fit_messages": FIT_MESSAGES,
    "activity_store": ACTIVITY_STORE,
    "sample_store": SAMPLE_STORE,
    "sleep_files": SLEEP_FILES,
    "sleep_store": SLEEP_STORE,
    "lap_store": LAP_STORE,
    "quarantine": QUARANTINE,
    "ingest_log": INGEST_LOG,
    "activity_completions": ACTIVITY_COMPLETIONS,
}

