"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; null and empty texts differ."""
    return F.xxhash64(text, text.isNull())


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows drawn by a hash of ``key``, and never twice as many; all rows if there are fewer.

    Tasks send only what is drawn, so the sample's size bounds what reaches the driver.
    """
    share = most / max(most, rows.count())
    drawn = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 31)) < int(share * (1 << 31))
    return rows.where(drawn).limit(2 * most)
