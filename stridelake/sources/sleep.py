"""Nightly sleep documents: find, validate and flatten the landed JSON.

The body is parsed once, as a variant, whose parts are checked for their kind
before the fields are read.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.activity_files import file_name


def read_sleep_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded sleep documents of a folder, at any depth, as rows of ``sleep_files``.

    ``path`` is relative to the folder and spelled as the file system does; the
    athlete is the N of a folder ``athlete_id=N`` in it, NULL without one, which
    rejects the document. Files of zero bytes are listed too, with an empty body
    and no ``landed_at``: Spark finds them but makes no row of them, so they are
    told by their names. The result feeds the sleep ingest.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "sleep_*.json").load(spark_path(folder)))
    below = F.col("path").substr(F.locate(root, F.col("path")) + F.lit(len(root)), F.length("path"))
    read = files.select(below.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
                        F.col("content").cast("string").alias("body"))
    found = ((unquote(urlsplit(name).path)[len(root):],) for name in files.inputFiles())
    empty = spark.createDataFrame(found, "path string").join(files.select(below.alias("path")), "path", "left_anti")
    listed = read.unionByName(empty.withColumn("body", F.lit("")), allowMissingColumns=True)
    athlete = F.regexp_extract("path", "(?:^|/)athlete_id=([0-9]+)/", 1).try_cast("long")
    return listed.select("path", athlete.alias("athlete_id"), "landed_at", "body")


def spark_path(folder: str) -> str:
    """A folder name in which Spark takes no character for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)


def sleep_documents(sleep_files: DataFrame) -> DataFrame:
    """Landed files named 'sleep_*.json' (case-sensitive); copies are still in."""
    name = file_name(F.col("path"))
    return sleep_files.where(name.startswith("sleep_") & name.endswith(".json"))


def _number(path: str, kind: str) -> Column:
    """A number of the document as ``kind``: 27000.0 and "27000" read as 27000, and NULL stands for a missing
    field, other text, lists and objects, and a number too large for ``kind``."""
    return F.try_variant_get("_doc", path, "double").try_cast(kind)


def _parsed(body: Column, documents: DataFrame) -> DataFrame:
    """``documents`` with the parsed body as ``_list``. JSON may repeat a name in an object; the last one counts.

    Spark reads whether it may from a setting when the expression is built, so
    the session's own value is put back at once.
    """
    conf, setting = documents.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        return documents.select("path", "athlete_id", F.try_parse_json(body).alias("_list"))
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def checked_documents(sleep_files: DataFrame) -> DataFrame:
    """Every candidate document, parsed once, as a compact row: path,
    athlete_id, rejection reason (NULL when accepted), and for accepted
    documents the night's date and measures.

    The body is parsed as the only element of an array, so text after the
    document makes it invalid. Copies of a path are dropped after parsing,
    when a row holds a few numbers instead of the whole body."""
    parsed = _parsed(F.concat(F.lit("["), "body", F.lit("]")), sleep_documents(sleep_files))
    one = F.try_variant_get("_list", "$[1]", "variant").isNull()
    parsed = parsed.select("path", "athlete_id", F.when(one, F.try_variant_get("_list", "$[0]", "variant")).alias("_doc"))
    parsed = parsed.select("*", F.schema_of_variant("_doc").alias("_kind"),
                           F.schema_of_variant(F.try_variant_get("_doc", "$.dailySleepDTO", "variant")).alias("_dto_kind"),
                           F.try_to_date(F.try_variant_get("_doc", "$.dailySleepDTO.calendarDate", "string"), "yyyy-MM-dd").alias("sleep_id"))
    reason = (F.when(~F.coalesce(F.col("_kind").startswith("OBJECT<"), F.lit(False)), F.lit("invalid_json"))
              .when(~F.coalesce(F.col("_dto_kind").startswith("OBJECT<") & (F.col("_dto_kind") != "OBJECT<>"), F.lit(False)), F.lit("no_sleep_dto"))
              .when(F.col("sleep_id").isNull(), F.lit("no_calendar_date"))
              .when(F.col("athlete_id").isNull(), F.lit("no_athlete")))
    night = "$.dailySleepDTO."
    measures = {
        "total_sleep_seconds": _number(night + "sleepTimeSeconds", "int"),
        "deep_sleep_seconds": _number(night + "deepSleepSeconds", "int"),
        "light_sleep_seconds": _number(night + "lightSleepSeconds", "int"),
        "rem_sleep_seconds": _number(night + "remSleepSeconds", "int"),
        "awake_sleep_seconds": _number(night + "awakeSleepSeconds", "int"),
        "avg_sleep_stress": _number(night + "avgSleepStress", "double"),
        "overall_score": _number(night + "sleepScores.overall.value", "int"),
        "avg_overnight_hrv": _number("$.avgOvernightHrv", "double"),
        "resting_heart_rate": _number("$.restingHeartRate", "int"),
    }
    compact = parsed.select("path", "athlete_id", reason.alias("reason"), "sleep_id", *[v.alias(n) for n, v in measures.items()])
    accepted = F.col("reason").isNull()
    return compact.dropDuplicates(["path"]).select(
        "path", "athlete_id", "reason", *[F.when(accepted, F.col(c)).alias(c) for c in ("sleep_id", *measures)])


def validate_sleep_files(sleep_files: DataFrame) -> DataFrame:
    checked = checked_documents(sleep_files)
    return checked.select("path", "athlete_id",
                          F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                          "reason")


NIGHT_COLUMNS = ["path", "athlete_id", "sleep_id", "total_sleep_seconds", "deep_sleep_seconds",
                 "light_sleep_seconds", "rem_sleep_seconds", "awake_sleep_seconds", "avg_sleep_stress",
                 "overall_score", "avg_overnight_hrv", "resting_heart_rate"]


def nights_of(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*NIGHT_COLUMNS)


def parse_sleep_files(sleep_files: DataFrame) -> DataFrame:
    """One night row per accepted document."""
    return nights_of(checked_documents(sleep_files))
