"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "counties",
    "monitor_sites",
    "hourly_readings",
    "pollution_payloads",
    "observations",
    "prediction_log",
    "forecast_requests",
)


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 5):+020.5f}"))
        elif isinstance(v, tuple):
            out.append((0, repr(tuple(round(x, 5) if isinstance(x, float) else x for x in v))))
        else:
            out.append((0, repr(v) if not isinstance(v, str) else v))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within tolerance); returns the row count."""
    cols, duck = duckdb_result(data_dir, sql)
    assert sorted(cols) == sorted(df.columns), f"columns differ: spark {df.columns} duckdb {cols}"
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    duck_rows = [tuple(_norm(v) for v in row) for row in duck]
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    spark_rows.sort(key=_sort_key)
    duck_rows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (
            f"row {i} differs:\n spark  {a}\n duckdb {b}\n columns {cols}"
        )
    return len(spark_rows)
