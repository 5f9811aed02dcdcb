"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerlens.sources.tables import LEDGER_SCHEMAS, table_path


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.0000001"))
    if isinstance(value, (int,)):
        return Decimal(value).normalize()
    if isinstance(value, (_dt.datetime, _dt.date, str)):
        return value
    return str(value)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    for name in LEDGER_SCHEMAS:
        path = table_path(location, name)
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_bag(spark_df, location: str, sql: str) -> None:
    cols, expected = duckdb_rows(location, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; unexpected {extra}")
