"""Helpers to compare a Spark result with the DuckDB result of its SQL twin."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW = ("restaurants", "menu_items", "customers", "drivers", "food_orders", "order_items", "deliveries", "signups", "events")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in r)
            for r in df.astype(object).where(pd.notna(df), None).itertuples(index=False)]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False, rel: float = 1e-9):
    assert len(spark_rows) == len(ref_rows), f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = ref_rows if ordered else sorted(ref_rows, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y), f"widths differ: {x} vs {y}"
        assert _close(x, y, rel), f"rows differ:\n  spark: {x}\n  sql:   {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]
