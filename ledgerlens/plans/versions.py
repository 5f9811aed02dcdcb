"""The current state of transactions that are delivered more than once or corrected later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_versions(rows: DataFrame, key: str = "id", time: str = "created_at") -> DataFrame:
    """One row per ``key``: its latest version, with the number of ``versions`` and of delivered ``copies``.

    The version with the latest ``time`` wins, null being the earliest; then
    the one greater in the other columns, in table order, null lowest.  Copies
    collapse before the versions are compared, both with partial aggregation,
    so a key that was delivered very often costs no more than others.
    """
    others = [name for name in rows.columns if name not in (key, time)]
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = distinct.groupBy(key).agg(
        F.max(F.struct(time, *others)).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("copies"),
    )
    return latest.select(*[F.col(name if name == key else f"_row.{name}").alias(name) for name in rows.columns], "versions", "copies")
