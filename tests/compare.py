"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("doc_files", "doc_units", "model_replies", "verdict_log", "file_events",
          "path_requests", "taxonomy", "lexicon", "ocr_results", "documents", "embeddings")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in sorted(value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict, bytes)) and
                                       type(v).__name__ != "ndarray" and pd.isna(v)) else v)
                         for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    data = [tuple(_norm(v) for v in row) for row in df.collect()]
    return columns, sorted(data, key=repr)


def diff(df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark DataFrame equals the SQL result as a multiset."""
    columns, got = spark_rows(df)
    want_frame = duckdb_result(root, sql)
    if list(want_frame.columns) != columns:
        return f"columns differ: {columns} vs {list(want_frame.columns)}"
    want = rows_of(want_frame, columns)
    if got == want:
        return None
    extra = [r for r in got if r not in set(want)][:limit]
    missing = [r for r in want if r not in set(got)][:limit]
    return f"{len(got)} vs {len(want)} rows; only spark: {extra}; only sql: {missing}"
