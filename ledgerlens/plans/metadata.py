"""Queries over the JSON metadata of transactions and single-account lookups."""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import json as js
from ledgerlens.functions.columns import money_sum, ntz
from ledgerlens.session import enable_json_last_key_wins


def _parsed(txns: DataFrame) -> DataFrame:
    enable_json_last_key_wins(txns.sparkSession)
    return txns.withColumn("_doc", js.parse("metadata"))


def risk_and_priority_json(txns: DataFrame) -> DataFrame:
    """The ``risk`` and ``priority`` values of each transaction's metadata as JSON text."""
    doc = _parsed(txns)
    return doc.select(
        "id", js.field_json(F.col("_doc"), "risk").alias("risk_json"),
        js.field_json(F.col("_doc"), "priority").alias("priority_json"),
    )


def priority_and_score_text(txns: DataFrame) -> DataFrame:
    """``priority`` and ``risk.score`` of each transaction's metadata as plain text."""
    doc = _parsed(txns)
    return doc.select(
        "id", js.field_text(F.col("_doc"), "priority").alias("priority"),
        js.field_text(F.col("_doc"), "risk", "score").alias("risk_score"),
    )


def containing(txns: DataFrame, pattern: Any) -> DataFrame:
    """Transactions whose metadata structurally contains ``pattern``, all columns unchanged."""
    enable_json_last_key_wins(txns.sparkSession)
    return txns.filter(js.document_contains("metadata", pattern))


def priority_totals(txns: DataFrame) -> DataFrame:
    """Transaction count and total amount per metadata priority (null is one group)."""
    doc = _parsed(txns)
    return doc.groupBy(js.field_text(F.col("_doc"), "priority").alias("priority")).agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("total")
    )


def most_frequent(df: DataFrame, column: str) -> str | None:
    """The non-null value of ``column`` held by the most rows (ties: the smallest value)."""
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


def account_history(txns: DataFrame, account: str | None, after: str | _dt.datetime) -> DataFrame:
    """All transactions of one account strictly after ``after``; both filters reach the Parquet scan."""
    return txns.filter((F.col("account_id") == F.lit(account).cast("string")) & (F.col("created_at") > ntz(after)))
