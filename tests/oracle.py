"""Compare a Spark job's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("posts", "incidents", "baskets", "vector_lines", "model_scores", "code_lists")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6):
    cols, expected = duck(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    norm_got = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    norm_exp = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(norm_got) == len(norm_exp), (len(norm_got), len(norm_exp))
    for a, b in zip(norm_got, norm_exp):
        assert a == b, (a, b)
