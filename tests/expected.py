"""Compare a Spark result with the DuckDB SQL of a query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from importlib import resources

import duckdb

TABLES = ["song_records", "listen_events", "log_lines", "catalog_files"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def expected_sql(name: str) -> str:
    return resources.files("tempolake.plans").joinpath(f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (2, v)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if hasattr(v, "asDict"):
        return (3, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Multiset equality of rows (floats to 6 decimals); returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing, extra = (list((Counter(x) - Counter(y)).elements())[:5] for x, y in ((b, a), (a, b)))
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
    return len(a)


def duckdb_rows_over(frames: dict, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL with each name bound to a pandas DataFrame or a Parquet path."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, value in frames.items():
        if isinstance(value, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{value}')")
        else:
            con.register(f"_{name}_frame", value)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}_frame")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_rows_equal(spark_df, expected_rows, columns=None) -> int:
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns), f"columns {spark_df.columns} != {columns}"
    a, b = normalized(got), normalized(expected_rows)
    if a != b:
        missing, extra = (list((Counter(x) - Counter(y)).elements())[:5] for x, y in ((b, a), (a, b)))
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
    return len(a)
