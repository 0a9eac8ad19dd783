"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2", "landing_lines", "sales_arrivals", "events")


def run_duckdb(sql: str, source_dir: str) -> pd.DataFrame:
    """Run reference SQL with each raw table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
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
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0) and False:
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(sdf) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in sdf.collect()]


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Multiset equality of a Spark result and a pandas frame, column by name."""
    cols = spark_df.columns
    got = sorted(spark_rows(spark_df.select(cols)), key=_key)
    want_df = expected.copy()
    for c in cols:
        if c in want_df and pd.api.types.is_datetime64_any_dtype(want_df[c]):
            sample = spark_df.schema[c].dataType.simpleString()
            if sample == "date":
                want_df[c] = want_df[c].dt.date
    want = sorted(rows_of(want_df, cols), key=_key)
    want = [tuple(v.date() if isinstance(v, dt.datetime) and spark_df.schema[c].dataType.simpleString() == "date" else v
                  for v, c in zip(r, cols)) for r in want]
    want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= float_tol * max(1, abs(b)), (c, g, w)
            else:
                assert a == b, f"column {c}: {a!r} != {b!r}\n spark {g}\n sql   {w}"
