"""Compare a Spark result with the same query answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb
import pandas as pd

PROJECT_TABLES = ("athletes", "fit_files", "fit_messages", "activity_store", "sample_store",
                  "sleep_files", "sleep_store")


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text()


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a, b = (a.date() if isinstance(a, dt.datetime) else a), (b.date() if isinstance(b, dt.datetime) else b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    g = sorted(rows_of(got, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in key))
    e = sorted(rows_of(expected, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in key))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for gr, er in zip(g, e):
        for c, a, b in zip(columns, gr, er):
            assert _same(a, b, tol), f"column {c}: {a!r} != {b!r} in {gr} vs {er}"
