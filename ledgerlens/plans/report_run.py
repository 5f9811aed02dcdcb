"""Run all finance reports for one ``as_of`` and write each as its own table.

Five reports share one per-account summary of the transactions, computed
in a single pass and checkpointed.  Every run works from the tables as they
are; each report's table is replaced once its new rows are written, so a run
that stops leaves whole reports, and the next one replaces them all.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import parse_time
from ledgerlens.plans import reports as R
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.sinks import save_table
from ledgerlens.sources.tables import read_table


def _report_builders(tables: dict[str, DataFrame], as_of: _dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    t = tables
    shared: list[DataFrame] = []

    def summary() -> DataFrame:
        """Per-account figures, computed in one pass over the transactions and checkpointed once."""
        if not shared:
            ensure_checkpoint_dir(t["txns"].sparkSession)
            shared.append(R.account_summary(t["txns"]).checkpoint(eager=True))
        return shared[0]

    return {
        "top_accounts_by_balance": lambda: R.top_accounts_by_balance(t["accounts"], t["txns"], summary=summary()),
        "overdue_invoices": lambda: R.overdue_invoices(t["users"], t["invoices"], as_of),
        "companies_at_risk": lambda: R.companies_at_risk(t["companies"], t["accounts"], t["txns"], as_of),
        "overdrawn_active_accounts": lambda: R.overdrawn_active_accounts(t["accounts"], t["txns"], summary=summary()),
        "latest_transaction": lambda: R.latest_transaction(t["txns"], summary=summary()),
        "negative_balances": lambda: R.negative_balances(t["txns"], summary=summary()),
        "duplicate_transactions": lambda: R.duplicate_transactions(t["txns"]),
        "top_customers_per_category": lambda: R.top_customers_per_category(t["txns"], t["customers"]),
        "month_over_month": lambda: R.month_over_month(t["txns"]),
        "dormant_accounts": lambda: R.dormant_accounts(t["accounts"], t["txns"], as_of, summary=summary()),
        "spend_percentiles": lambda: R.spend_percentiles(t["txns"]),
    }


def report_table(report: str, location: str, as_of: str | _dt.datetime) -> str:
    """Name of the table that holds ``report`` over the tables under ``location`` for ``as_of``."""
    source = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:8]
    return f"{report}_{parse_time(as_of):%Y%m%d%H%M%S}_{source}"


def run_reports(spark: SparkSession, location: str, as_of: str | _dt.datetime) -> DataFrame:
    """Write every finance report for ``as_of`` to its own table, named by ``report_table``.

    Returns one row per report: its name and its row count.
    """
    names = ("accounts", "txns", "users", "invoices", "companies", "customers")
    tables = {n: read_table(spark, location, n) for n in names}
    counts = [
        (report, save_table(build(), report_table(report, location, as_of)).count())
        for report, build in _report_builders(tables, parse_time(as_of)).items()
    ]
    return spark.createDataFrame(counts, "report string, rows bigint")
