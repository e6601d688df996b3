"""Helpers shared by the corpus operators: reading, intermediate tables, size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import scratch_path

# A join side is broadcast only when it holds at most this many 8-byte values,
# some 60 MB as a hash table in each executor.
BROADCAST_VALUES = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared working folder and read it back.

    Everything built on the result starts from those files, so a lost executor
    costs no more than its own tasks and nothing above is computed twice.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                 values: Column | None = None) -> DataFrame:
    """Join ``small``, a materialized table, to ``large`` without moving ``large`` where possible.

    ``small`` is counted first (``values`` says how many 8-byte values a row
    holds, 2 by default). Up to ``BROADCAST_VALUES`` it is broadcast; beyond
    that both sides are shuffled and adaptive execution splits hot keys.
    """
    total = small.select(F.sum(F.lit(2) if values is None else values)).first()[0] or 0
    return large.join(F.broadcast(small) if total <= BROADCAST_VALUES else small, on, how)
