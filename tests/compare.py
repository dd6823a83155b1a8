"""Helpers for tests: DuckDB views over the tables and bag comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("script_lines", "corpus_files", "plays", "line_stream", "job_requests", "play_scripts")


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_bag(df) -> Counter:
    cols = df.columns
    return bag([r.asDict() for r in df.collect()], cols)


def duck_bag(con, sql: str, columns) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = [dict(zip(names, r)) for r in res.fetchall()]
    return bag(rows, columns)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in oracle: {only_b}"


def lines_df(spark, texts, file_id=1, path="a/P_characters/X.txt", start=1):
    """A one-file corpus table built from the given line texts."""
    rows = [(file_id, start + i, file_id * 100000 + start + i, path, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line_id long, path string, text string")
