"""Erasing athletes who leave.

All tables are written anew to another folder, without a row of these athletes.
That folder serves as the ``tables_dir`` of every job, so an ingest that runs on
it cannot bring anyone back. The old folders are left untouched: delete them
once jobs use the new one, since they still hold the erased rows.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake import schemas
from stridelake.sources.tables import TrainingStore, empty_frame, path_exists, read_table

CLOSED_ACCOUNTS = (40999999001,)
REPORTED = ("athletes", "fit_files", "fit_messages", "activity_store", "sample_store", "sleep_files", "sleep_store")
LANDED = ("athletes", "fit_files", "fit_messages", "sleep_files")


def erase_athletes(spark: SparkSession, tables_dir: str, athlete_ids: Collection[int], remaining_dir: str,
                   store_root: str | None = None) -> DataFrame:
    """Write what remains to ``remaining_dir``; returns ``rows_erased`` and ``rows_kept`` of the landed and stored tables.

    With ``store_root``, what ingests appended there is taken along, with laps,
    log and quarantine. Stored daily stress is not: it is built again from the
    activities that remain. Repeated rows stay repeated, and count each time.
    """
    store = TrainingStore(root=store_root or remaining_dir, seed_dir=tables_dir)
    gone = F.coalesce(F.col("athlete_id").isin([*athlete_ids]), F.lit(False))
    counts = []
    for name in schemas.TABLES.keys() - {"activity_completions"}:  # those are in the activities by now
        if name in LANDED:
            table = read_table(spark, tables_dir, name) if path_exists(spark, os.path.join(tables_dir, f"{name}.parquet")) \
                else empty_frame(spark, schemas.TABLES[name])
        else:
            table = store.read(spark, name)
        table.where(~gone).write.parquet(os.path.join(remaining_dir, f"{name}.parquet"))
        if name in REPORTED:
            counts.append(table.agg(F.count_if(gone).alias("rows_erased"), F.count_if(~gone).alias("rows_kept"))
                          .select(F.lit(name).alias("table_name"), "rows_erased", "rows_kept"))
    return functools.reduce(DataFrame.unionByName, counts)
