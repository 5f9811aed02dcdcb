"""The payment forecast against what happened later, and against changes of what it must not know."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.forecast import payment_forecast
from ledgerlens.sources.tables import read_tables
from tests.conftest import data_dir

AS_OF, LATER = "2026-01-01 00:00:00", "2026-01-31 00:00:00"


@pytest.fixture(scope="module")
def ledger(spark):
    return read_tables(spark, data_dir("sf0.1"), "invoices", "payments")


def test_chances_match_what_was_paid(ledger):
    invoices, payments = ledger
    paid = payments.filter(F.col("created_at") < LATER).groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    due = invoices.select(F.col("id").alias("invoice_id"), "amount")
    rows = payment_forecast(invoices, payments, AS_OF).join(due, "invoice_id").join(paid, "invoice_id", "left").collect()
    hit = [row["probability"] for row in rows if row["paid"] is not None and row["paid"] >= row["amount"]]
    miss = [row["probability"] for row in rows if row["paid"] is None or row["paid"] < row["amount"]]
    assert len(rows) >= 1000 and len(hit) + len(miss) == len(rows) and all(0 <= row["probability"] <= 1 for row in rows)
    assert len(hit) / 2 <= sum(hit) + sum(miss) <= 2 * len(hit)
    assert sum(hit) / len(hit) >= 3 * sum(miss) / len(miss)


def test_later_rows_and_stored_status_change_nothing(ledger):
    invoices, payments = ledger
    early = [table.filter((F.col("created_at") < AS_OF) | F.col("created_at").isNull()) for table in ledger]
    changed = payment_forecast(early[0].withColumn("status", F.lit("paid")), early[1], AS_OF)
    digits = lambda df: sorted((r["invoice_id"], r["outstanding"], round(r["probability"], 12)) for r in df.collect())
    assert digits(changed) == digits(payment_forecast(invoices, payments, AS_OF))


def test_no_invoices_no_forecast(ledger):
    assert payment_forecast(ledger[0].limit(0), ledger[1].limit(0), AS_OF).count() == 0
