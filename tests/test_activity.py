"""Account behaviour over time and table loading on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import activity, loading, versions
from ledgerlens.sources.tables import LEDGER_SCHEMAS, read_table
from tests.conftest import data_dir

DAY = dt.datetime(2025, 5, 1)


def txns(spark, rows):
    """Transactions from (account, amount, time) and optionally a type."""
    full = [(str(i), r[0], None, None if r[1] is None else Decimal(r[1]), r[3] if len(r) > 3 else "credit", r[2], None, None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER_SCHEMAS["txns"]).repartition(4)


@pytest.mark.parametrize("blocks", [1, 7])
def test_baselines_hold_the_ninety_days_before(spark, blocks):
    after = lambda days, micros=0: DAY + dt.timedelta(days=days, microseconds=micros)
    rows = [("a", 10, DAY), ("a", 30, after(1)), ("a", 99, after(90)), ("a", 7, after(90, 1)), ("a", 1, after(90, 1)), ("a", None, after(91, 1)),
            ("same", 5, DAY), ("same", 5, after(1)), ("same", 8, after(2)), (None, 1, DAY), ("a", 2, None)]
    got = {r["id"]: tuple(r)[4:] for r in activity.unusual_amounts(txns(spark, rows), blocks=blocks).collect()}
    assert {i: (n, mean) for i, (n, mean, _) in got.items()} == {
        "0": (0, None), "1": (1, 10), "2": (2, 20), "3": (2, 64.5), "4": (2, 64.5), "5": (3, pytest.approx(107 / 3)),
        "6": (0, None), "7": (1, 5), "8": (2, 5), "9": (0, None), "10": (0, None),
    }
    scores = {i: score for i, (*_, score) in got.items() if score is not None}
    assert scores == {"2": pytest.approx(79 / 200**0.5), "3": pytest.approx(-57.5 / 2380.5**0.5), "4": pytest.approx(-63.5 / 2380.5**0.5)}


def test_idle_months_and_days_count_in_balances(spark):
    rows = [("a", 31, dt.datetime(2025, 1, 31, 9)), ("a", 10, dt.datetime(2025, 3, 1), "debit"), ("a", 10, dt.datetime(2025, 3, 31, 23)), ("a", 5, dt.datetime(2025, 5, 1))]
    got = activity.monthly_balances(txns(spark, rows), "2025-05-01").orderBy("month").collect()
    assert [tuple(map(float, tuple(row)[2:])) for row in got] == [(0, 31, 0, 1), (31, 31, 31, 31), (31, 31, 21, 21.32), (31, 31, 31, 31)]


def test_openings_are_the_closings_before_and_retention_starts_at_all(spark):
    location = data_dir("sf0.01")
    months = jobs.monthly_balances(spark, location)
    before = months.select("account_id", (F.add_months("month", 1)).cast("timestamp_ntz").alias("month"), F.col("closing").alias("was"))
    assert months.join(before, ["account_id", "month"]).filter("opening <> was").count() == 0
    assert {row[0] for row in jobs.account_retention(spark, location).filter("months_later = 0").select("retention_pct").collect()} == {100}


def test_delivering_a_row_again_changes_only_copies(spark):
    rows = read_table(spark, data_dir("sf0.01"), "txns")
    once, twice = (versions.current_versions(df) for df in (rows, rows.union(rows)))
    assert once.agg(F.sum("copies")).first()[0] == rows.count()
    assert once.withColumn("copies", F.col("copies") * 2).exceptAll(twice).count() == 0


def test_broken_links_are_set_aside_and_counted(spark):
    counts = jobs.ledger_load(spark, data_dir("odd")).collect()
    review = {row["link"]: row["count"] for row in spark.table("ledger_review").groupBy("link").count().collect()}
    assert {row["link"]: row["broken_links"] for row in counts if row["broken_links"]} == review
    for name, column, target in loading.LINKS:
        row = next(row for row in counts if row["link"] == f"{name}.{column}")
        published, ids = spark.table(f"ledger_{name}"), spark.table(f"ledger_{target}").select(F.col("id").alias("_id"))
        assert row["rows"] - row["null_links"] - row["broken_links"] == published.join(ids, F.col(column) == F.col("_id"), "left_semi").count()
        assert row["rows"] == read_table(spark, data_dir("odd"), name).count()
