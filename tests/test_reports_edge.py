"""The finance reports on a small ledger built for the test: ties, exact cutoffs, nulls and orphans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.plans import ledger, reports
from ledgerlens.sources.tables import LEDGER_SCHEMAS

AS_OF = "2026-03-31 00:00:00"


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def book(spark):
    companies = [
        ("C1", "Alfa", "retail", None), ("C2", "Beta", "energy", None), ("C3", "Gamma", "media", None),
        ("C4", "Delta", "travel", None), ("C5", "Omega", "legal", None),
    ]
    accounts = [
        ("A1", "C1", "U1", "Ops", "1", "active", D("-10.00"), None),
        ("A2", "C2", "U1", "Tax", "2", "active", D("50.00"), None),
        ("A3", "C3", "U2", "Ops", "3", "active", D("0.00"), None),
        ("A4", "C3", "U2", "Frozen", "4", "suspended", None, None),
        ("A5", "C4", "U3", "Empty", "5", "active", D("-1.00"), None),
        ("A6", "C2", "U3", "Fees", "6", "active", D("5.00"), None),
    ]
    tx = [
        ("X01", "A1", "300.00", "credit", "2026-01-10 09:00:00"),
        ("X02", "A1", "100.00", "debit", "2026-03-01 00:00:00"),
        ("X03", "A1", "100.00", "debit", "2026-03-01 18:00:00"),
        ("X04", "A2", "100.00", "credit", "2026-03-05 10:00:00"),
        ("X05", "A3", "50.00", "credit", "2026-03-10 08:00:00"),
        ("X06", "A3", "100.00", "debit", "2026-03-10 08:00:00"),
        ("X07", "A6", "7.00", "fee", "2026-01-20 12:00:00"),
        ("X08", "A6", "250.00", "debit", "2026-03-20 12:00:00"),
        ("X09", "A4", "900.00", "credit", "2026-01-15 12:00:00"),
        ("X10", "A9", "20.00", "debit", "2026-03-25 12:00:00"),
    ]
    txns = [(i, a, a, D(m), t, T(c), "settled", 1, None) for i, a, m, t, c in tx]
    users = [("U1", "Ana", "a@example.com", None), ("U2", "Bo", "b@example.com", None),
             ("U3", "Cy", "c@example.com", None)]
    invoices = [
        ("I1", "U1", D("100.00"), "pending", T("2026-01-05 00:00:00")),
        ("I2", "U1", D("50.00"), "pending", T("2026-02-28 23:59:59")),
        ("I3", "U1", D("70.00"), "pending", T("2026-03-01 00:00:00")),
        ("I4", "U2", D("500.00"), "paid", T("2026-01-01 00:00:00")),
        ("I5", "U3", None, "pending", T("2026-01-02 00:00:00")),
    ]
    def make(data, name):
        return spark.createDataFrame(data, LEDGER_SCHEMAS[name])

    return {
        "companies": make(companies, "companies"), "accounts": make(accounts, "accounts"),
        "txns": make(txns, "txns"), "users": make(users, "users"), "invoices": make(invoices, "invoices"),
    }


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_accounts_keeps_ties(book):
    out = reports.top_accounts_by_balance(book["accounts"], book["txns"], n=2)
    got = rows(out, "name", "total_credits", "total_debits", "balance", "tx_count")
    assert got[2] == ("Ops", D("50.00"), D("100.00"), D("-50.00"), 2)
    assert sorted(got[:2]) == [("Ops", D("300.00"), D("200.00"), D("100.00"), 3), ("Tax", D("100.00"), D("0.00"), D("100.00"), 1)]


def test_overdue_invoices_strict_cutoff_and_null_total_first(book):
    out = reports.overdue_invoices(book["users"], book["invoices"], AS_OF)
    assert rows(out, "user_id", "pending_count", "pending_total", "oldest_pending") == [
        ("U3", 1, None, T("2026-01-02 00:00:00")),
        ("U1", 2, D("150.00"), T("2026-01-05 00:00:00")),
    ]


def test_companies_at_risk_reasons(book):
    out = reports.companies_at_risk(book["companies"], book["accounts"], book["txns"], AS_OF)
    got = rows(out, "name", "negative_accounts", "total_credits", "total_debits", "risk_reason")
    assert sorted(got[:2]) == [("Alfa", 1, D("0.00"), D("200.00"), "both"), ("Delta", 1, D("0.00"), D("0.00"), "negative_balance")]
    assert got[2:] == [("Beta", 0, D("100.00"), D("250.00"), "high_debits")]


def test_balances(book):
    out = reports.overdrawn_active_accounts(book["accounts"], book["txns"])
    assert rows(out, "name", "balance") == [("Fees", D("-257.00")), ("Ops", D("-50.00"))]
    neg = reports.negative_balances(book["txns"])
    assert sorted(rows(neg, "account_id", "balance")) == [("A3", D("-50.00")), ("A6", D("-257.00")), ("A9", D("-20.00"))]


def test_latest_duplicates_months_dormant(book):
    latest = reports.latest_transaction(book["txns"])
    assert sorted(r["id"] for r in latest.collect()) == ["X03", "X04", "X06", "X08", "X09", "X10"]
    dup = reports.duplicate_transactions(book["txns"])
    assert rows(dup, "account_id", "amount", "day", "repetitions") == [("A1", D("100.00"), dt.date(2026, 3, 1), 2)]
    mom = reports.month_over_month(book["txns"])
    assert rows(mom, "month", "total", "previous_total", "change_pct") == [
        (T("2026-01-01 00:00:00"), D("1207.00"), None, None),
        (T("2026-03-01 00:00:00"), D("720.00"), D("1207.00"), D("-40.35")),
    ]
    dormant = reports.dormant_accounts(book["accounts"], book["txns"], AS_OF)
    assert sorted(rows(dormant, "id", "last_transaction"), key=str) == [("A4", T("2026-01-15 12:00:00")), ("A5", None)]


def test_joins_and_filtered_sums(book):
    counts = dict(rows(ledger.transactions_per_account_name(book["accounts"], book["txns"]), "name", "tx_count"))
    assert counts == {"Ops": 5, "Tax": 1, "Frozen": 1, "Empty": 0, "Fees": 2}
    assert ledger.names_with_amounts_full(book["accounts"], book["txns"]).count() == 11
    filtered = {r["account_id"]: r["debits"] for r in ledger.credit_debit_filtered(book["txns"]).collect()}
    pivot = {r["account_id"]: r["total_debits"] for r in ledger.credit_debit_pivot(book["txns"]).collect()}
    assert filtered["A2"] is None and pivot["A2"] == D("0.00")


def test_top_accounts_beyond_the_window_limit_threshold(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window as W

    from ledgerlens.sources.tables import read_table
    from tests.conftest import data_dir

    location = data_dir("odd")
    accounts, txns = read_table(spark, location, "accounts"), read_table(spark, location, "txns")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got = reports.top_accounts_by_balance(accounts, txns, n=50)
        rows_got = sorted((r["account_id"], r["balance"]) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    base = reports.top_accounts_by_balance(accounts, txns, n=10**6).withColumn(
        "_p", F.dense_rank().over(W.orderBy(F.col("balance").desc_nulls_first()))
    )
    expected = sorted((r["account_id"], r["balance"]) for r in base.filter("_p <= 50").collect())
    assert rows_got == expected and len(rows_got) >= 50


def test_keep_top_distinct_ranks_null_highest_on_both_paths(spark):
    from decimal import Decimal as Dec

    rows = [("a", None), ("b", Dec("5")), ("c", Dec("5")), ("d", Dec("3")), ("e", Dec("1")), ("f", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)")
    for threshold in ("1000", "1"):
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
        try:
            kept = sorted(r["k"] for r in reports.keep_top_distinct(df, "v", 2).collect())
        finally:
            spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
        assert kept == ["a", "b", "c", "f"]
