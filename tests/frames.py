"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["temperature_records", "co2_records", "wire_records", "consumer_offsets", "topic_routes"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def spark_result(df) -> pd.DataFrame:
    """A Spark result whose whole numbers stay whole beside nulls."""
    out = df.toPandas()
    return out.astype({c: "Int64" for c, kind in df.dtypes if kind in ("int", "bigint")})


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (x is pd.NaT or (not isinstance(x, (str, bytes, bytearray)) and pd.isna(x) and not isinstance(x, float))) else x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x if not isinstance(x, float) else round(x, 6))) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    if isinstance(a, str) and isinstance(b, str) and a != b:
        # Rendered averages: the last digits depend on summation order.
        try:
            return _close(float(a), float(b), rel)
        except ValueError:
            return False
    return a == b


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal)."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row counts differ: {len(spark_df)} vs {len(duck_df)}")
    cols = list(spark_df.columns)
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
