"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("pos_lines", "pos_payments", "pos_cancels", "item_master", "promotions", "journal_rows", "stock_master",
          "workbook_cells", "outlets", "supplier_contacts", "delivery_rules", "mail_messages")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def same(a, b, tol: float, abs_tol: float = 0.0) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= max(tol * max(1.0, abs(float(a))), abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return str(a)[:19] == str(b)[:19]
    return str(a) == str(b)


def mismatches(spark_df, data_dir: str, sql: str, tol: float = 1e-6, abs_tol: float = 0.0) -> list[str]:
    """Differences between the Spark result and the SQL, as readable lines (empty when equal)."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(got.columns)
    problems = []
    if list(want.columns) != cols:
        problems.append(f"columns {cols} != {list(want.columns)}")
        cols = [c for c in cols if c in want.columns]
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        problems.append(f"rows {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not all(same(x, y, tol, abs_tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
