"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("eng_bigram_lines", "heb_bigram_lines", "book_lines", "bigram_feed", "pair_judgments")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET max_temp_directory_size = '4GB'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, digits=6, rel_tol=1e-9):
    """Multiset equality; doubles compared after rounding (with a relative check for large values)."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return
    only_a = a - b
    only_b = b - a
    # Tolerate last-digit rounding differences of doubles.
    left = sorted(only_a.elements(), key=repr)
    right = sorted(only_b.elements(), key=repr)
    if len(left) == len(right):
        ok = True
        for x, y in zip(left, right):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=10 ** -digits):
                        ok = False
                elif u != v:
                    ok = False
        if ok:
            return
    raise AssertionError(
        f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in DuckDB; "
        f"e.g. spark={left[:3]} duck={right[:3]}"
    )
