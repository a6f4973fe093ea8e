"""Order-insensitive comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def duckdb_rows(data_dir: str, sql: str, tables=("flows_day1", "flows_day2", "syn_training", "run_log")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, names, expected, digits: int = 9) -> None:
    assert spark_df.columns == list(names), (spark_df.columns, names)
    got = rows_of(spark_df.collect(), digits)
    want = rows_of(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
