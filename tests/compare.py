"""Helpers that compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

from collections import Counter

import duckdb

LINE_TABLES = ("log_lines", "text_lines", "pair_lines", "count_lines", "time_windows")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}") + 0.0  # sums may differ in their last digits
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    only_spark = list((a - b).items())[:limit]
    only_duck = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_spark}\nduckdb-only {sum((b - a).values())}: {only_duck}"
