"""Approximate quantiles stay within their rank error; report runs keep their tables apart and current."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports
from ledgerlens.plans.ledger import spend_quantiles_approx
from ledgerlens.plans.report_run import report_table, run_reports
from ledgerlens.plans.reports import REPORTS
from ledgerlens.sources.sinks import save_table
from ledgerlens.sources.tables import read_table
from tests.conftest import data_dir


def test_quantile_rank_error_within_one_percent(spark):
    location = data_dir("sf0.01")
    rows = pq.read_table(f"{location}/txns.parquet", columns=["customer_id", "amount"]).to_pylist()
    totals = {}
    for r in rows:
        if r["customer_id"] is None or r["amount"] is None:
            totals.setdefault(r["customer_id"], None) if r["customer_id"] is not None else None
            continue
        totals[r["customer_id"]] = (totals.get(r["customer_id"]) or 0) + r["amount"]
    values = sorted(v for v in totals.values() if v is not None)
    n = len(values)
    result = spend_quantiles_approx(read_table(spark, location, "txns")).orderBy("q").collect()
    assert [round(r["q"], 2) for r in result] == [round(i / 100, 2) for i in range(1, 100)]
    previous = None
    for r in result:
        assert r["value"] in values
        positions = [i for i, v in enumerate(values) if v == r["value"]]
        target = r["q"] * n
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1
        assert previous is None or r["value"] >= previous
        previous = r["value"]


AS_OF = "2026-04-01 00:00:00"


REPORT_PLANS = {
    "latest_transaction": reports.latest_transaction,
    "negative_balances": reports.negative_balances,
    "duplicate_transactions": reports.duplicate_transactions,
}


def _table_matches(spark, location, report):
    expected = REPORT_PLANS[report](read_table(spark, location, "txns"))
    return compare_rows(spark.table(report_table(report, location, AS_OF)), expected)


def compare_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_report_runs_over_different_data_keep_their_own_tables(spark):
    small, odd = data_dir("sf0.001"), data_dir("odd")
    counts = {}
    for location in (small, odd, small):
        counts[location] = {r["report"]: r["rows"] for r in run_reports(spark, location, AS_OF).collect()}
        assert set(counts[location]) == set(REPORTS)
    for location in (small, odd):
        for report in REPORT_PLANS:
            assert _table_matches(spark, location, report)
            assert spark.table(report_table(report, location, AS_OF)).count() == counts[location][report]


def test_report_run_works_from_the_tables_as_they_are(spark, tmp_path):
    location = str(tmp_path)
    for name in ("accounts", "users", "invoices", "companies", "customers"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{location}/{name}.parquet")
    txns = read_table(spark, data_dir("sf0.001"), "txns")
    txns.write.parquet(f"{location}/txns.parquet")
    run_reports(spark, location, AS_OF)
    txns.limit(50).write.mode("append").parquet(f"{location}/txns.parquet")
    run_reports(spark, location, AS_OF)
    assert _table_matches(spark, location, "negative_balances")


def test_a_failed_write_leaves_the_earlier_table(spark):
    save_table(spark.range(3), "kept_after_failure")
    with pytest.raises(Exception, match="broken"):
        save_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), "kept_after_failure")
    assert spark.table("kept_after_failure").count() == 3
