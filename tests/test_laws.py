"""Laws the ledger queries must satisfy, checked on the sf0.01 and odd tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import reports
from ledgerlens.sources.tables import read_table
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_last_running_total_is_the_account_sum(spark, dataset):
    location = data_dir(dataset)
    running = jobs.window_running_total(spark, location)
    last = running.groupBy("account_id").agg(F.max_by("running_total", F.struct("created_at", "id", "amount")).alias("last"))
    sums = read_table(spark, location, "txns").groupBy("account_id").agg(F.sum("amount").alias("s"))
    undated_last = running.filter(F.col("created_at").isNull()).select("account_id").distinct()
    joined = last.join(sums, last["account_id"].eqNullSafe(sums["account_id"])).select(last["account_id"], "last", "s")
    checked = joined.join(undated_last, joined["account_id"].eqNullSafe(undated_last["account_id"]), "left_anti")
    assert checked.filter(~F.col("last").eqNullSafe(F.col("s"))).count() == 0
    assert checked.count() > 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_subtotals_add_up(spark, dataset):
    rows = jobs.agg_grouping_sets(spark, data_dir(dataset)).collect()
    overall = [r["total"] for r in rows if r["grouping_level"] == "all"]
    assert len(overall) == 1
    accounts = [r["total"] for r in rows if r["grouping_level"] == "account" and r["total"] is not None]
    assert sum(accounts, Decimal(0)) == overall[0]
    months = defaultdict(Decimal)
    for r in rows:
        if r["grouping_level"] == "account_month" and r["total"] is not None:
            months[r["account_id"]] += r["total"]
    for r in rows:
        if r["grouping_level"] == "account" and r["total"] is not None:
            assert months[r["account_id"]] == r["total"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_profile_counts_every_row(spark, dataset):
    location = data_dir(dataset)
    profile = jobs.weekday_hour_profile(spark, location)
    assert profile.agg(F.sum("tx_count")).first()[0] == read_table(spark, location, "txns").count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_statement_ends_at_the_signed_balance(spark, dataset):
    location = data_dir(dataset)
    statement = jobs.account_statement(spark, location)
    # Undated rows come last in the statement's order.
    ordering = F.struct(F.col("created_at").isNull(), "created_at", "id", "amount", "type")
    last = statement.groupBy("account_id").agg(F.max_by("running_balance", ordering).alias("last"))
    signed = reports.signed_balances(read_table(spark, location, "txns")).filter(F.col("account_id").isNotNull())
    joined = last.join(signed, "account_id")
    mismatched = joined.filter(~F.col("last").eqNullSafe(F.coalesce(F.col("balance"), F.lit(0))))
    assert joined.count() == signed.count() and mismatched.count() == 0


def test_earlier_counts_equal_pair_counts(spark):
    location = data_dir("odd")
    rows = pq.read_table(f"{location}/txns.parquet", columns=["account_id", "created_at"]).to_pylist()
    times = defaultdict(list)
    for r in rows:
        if r["account_id"] is not None and r["created_at"] is not None:
            times[r["account_id"]].append(r["created_at"])
    pairs = {}
    for account, ts in times.items():
        ts.sort()
        count, i = 0, 0
        for j, t in enumerate(ts):
            while ts[i] < t:
                i += 1
            count += i
        pairs[account] = count
    stats = jobs.earlier_amount_stats(spark, location).filter(F.col("account_id").isNotNull())
    got = {r["account_id"]: r["n"] for r in stats.groupBy("account_id").agg(F.sum("earlier_count").alias("n")).collect()}
    assert {a: n for a, n in got.items() if a in pairs} == pairs
    assert all(n == 0 for a, n in got.items() if a not in pairs)
