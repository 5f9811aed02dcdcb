"""Risk figures of one date don't depend on the others, and its row is replaced when it runs again."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import reports
from ledgerlens.plans.risk_history import keep_history
from ledgerlens.sources.tables import read_tables
from tests.conftest import data_dir


def test_a_date_equals_the_reports_and_is_the_same_alone(spark):
    location, date = data_dir("sf0.01"), "2024-07-15 12:00:00"
    alone = jobs.risk_history(spark, location, [date]).collect()
    among = jobs.risk_history(spark, location, ["2025-03-01", date, "2023-01-01"]).collect()
    assert [row for row in among if row["as_of"] == alone[0]["as_of"]] == alone and len(among) == 3
    names = ("users", "invoices", "companies", "accounts", "txns")
    seen = {name: df.filter(F.col("created_at").isNull() | (F.col("created_at") < date)) for name, df in zip(names, read_tables(spark, location, *names))}
    overdue = reports.overdue_invoices(seen["users"], seen["invoices"], date)
    risky = reports.companies_at_risk(seen["companies"], seen["accounts"], seen["txns"], date).collect()
    dormant = reports.dormant_accounts(seen["accounts"], seen["txns"], date)
    assert tuple(alone[0])[1:] == (
        overdue.count(), overdue.agg(F.sum("pending_total")).first()[0], len(risky),
        sum(row["risk_reason"] != "negative_balance" for row in risky), dormant.count(),
    )


def test_a_rerun_replaces_its_dates_only(spark):
    row = lambda day, n: spark.sql(f"select timestamp_ntz'2025-01-0{day}' as as_of, {n} as n")
    keep_history(spark, row(1, 1).union(row(2, 1)), "kept_history")
    assert {(r[0].day, r[1]) for r in keep_history(spark, row(2, 5).union(row(3, 5)), "kept_history").collect()} == {(1, 1), (2, 5), (3, 5)}
