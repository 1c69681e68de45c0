"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["job_postings", "fetched_pages", "job_snapshots", "candidate_profiles",
          "bookmark_events", "chat_messages", "course_catalog"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in list(v))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    for c, t in df.dtypes:
        if t == "timestamp":
            pdf[c] = pd.to_datetime(pdf[c])
    return list(df.columns), rows_of(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows_of(pdf)


def assert_same(spark_df, con, sql: str) -> None:
    cols_s, rows_s = spark_rows(spark_df)
    cols_d, rows_d = duck_rows(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    for a, b in zip(rows_s, rows_d):
        assert a == b, (a, b)
