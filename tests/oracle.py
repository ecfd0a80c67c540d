"""Compare a Spark result with DuckDB running the expected SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("candles", "candle_lines", "topic_messages", "offset_commits")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame, digits: int):
    out = []
    for rec in pdf.astype(object).where(pd.notnull(pdf), None).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def assert_same(spark_df, sql: str, base_dir: str, digits: int = 6) -> None:
    got_pdf = spark_df.toPandas()
    want_pdf = duck(sql, base_dir)
    assert list(got_pdf.columns) == list(want_pdf.columns), (got_pdf.columns, want_pdf.columns)
    got = Counter(rows_of(got_pdf, digits))
    want = Counter(rows_of(want_pdf, digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
