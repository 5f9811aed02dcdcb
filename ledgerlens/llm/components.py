"""Connected components of links between ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of an id moves to the smallest one around it."""
    both = links.union(links.select("low", "high")).toDF("id", "other")
    least = both.groupBy("id").agg(F.min("other").alias("least"))
    moved = both.where(F.col("other") > F.col("id")).join(least, "id")
    return moved.select(F.col("other").alias("high"), F.least("id", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """An id and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")).select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links``.

    ``links`` has two id columns; null ids and links of an id to itself don't
    count.  Each round is written to the checkpoint folder, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
