"""Physical plans: filters reach the scan, scans read only needed columns, no Python
runs per row, and no fact-sized input is sent to a single partition."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

GLOBAL_ORDER_JOBS = [
    "window_row_number", "window_running_total", "window_moving_average", "window_lag_delta", "window_lead",
    "window_rank", "window_dense_rank", "window_ntile", "spend_percentiles", "earlier_amount_stats",
    "account_statement",
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", [
    "top_accounts_by_balance", "companies_at_risk", "json_contains", "json_field_text", "window_moving_average",
    "spend_percentiles", "month_over_month", "duplicate_transaction_rows", "join_full_outer",
])
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", GLOBAL_ORDER_JOBS)
def test_global_orders_never_use_one_partition(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_cutoff_and_status_reach_the_scan(spark):
    from ledgerlens.plans import reports
    from ledgerlens.sources.tables import read_table

    location = data_dir("sf0.001")
    report = reports.overdue_invoices(
        read_table(spark, location, "users"), read_table(spark, location, "invoices"), "2026-04-01 00:00:00"
    )
    plan = _plan(report)
    assert "EqualTo(status,pending)" in plan and "LessThan(created_at,2026-03-02T00:00)" in plan
    risk = reports.companies_at_risk(
        read_table(spark, location, "companies"), read_table(spark, location, "accounts"),
        read_table(spark, location, "txns"), "2026-04-01 00:00:00",
    )
    assert "GreaterThanOrEqual(created_at,2026-03-02T00:00)" in _plan(risk)


def test_scans_read_only_needed_columns(spark):
    from ledgerlens.plans import reports
    from ledgerlens.sources.tables import read_table

    location = data_dir("sf0.001")
    report = reports.top_accounts_by_balance(read_table(spark, location, "accounts"), read_table(spark, location, "txns"))
    plan = _plan(report)
    assert "ReadSchema: struct<account_id:string,amount:decimal(18,2),type:string>" in plan
    assert "ReadSchema: struct<id:string,name:string,status:string>" in plan


def test_hot_account_is_combined_before_shuffle(spark):
    from ledgerlens.plans import reports
    from ledgerlens.sources.tables import read_table

    plan = _plan(reports.latest_transaction(read_table(spark, data_dir("sf0.001"), "txns")))
    assert "partial_max" in plan


def test_top_n_filters_before_the_shuffle(spark):
    from ledgerlens.plans import reports
    from ledgerlens.sources.tables import read_table

    location = data_dir("sf0.001")
    per_category = reports.top_customers_per_category(
        read_table(spark, location, "txns"), read_table(spark, location, "customers")
    )
    for df in (jobs.top_n_with_ties(spark, location), per_category):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_accounts_limits_candidates_before_the_single_task(spark):
    from ledgerlens.plans import reports
    from ledgerlens.sources.tables import read_table

    location = data_dir("sf0.001")
    plan = _plan(reports.top_accounts_by_balance(read_table(spark, location, "accounts"), read_table(spark, location, "txns")))
    # Each task keeps its highest balances, and no rank gathers the accounts.
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["agg_grouping_sets"])
def test_levels_of_a_total_share_one_scan(spark, name):
    totals = getattr(jobs, name)(spark, data_dir("sf0.01"))
    totals.collect()
    final = totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize("name", ["window_moving_average", "window_lag_delta", "window_lead"])
def test_neighbours_need_no_join_of_the_rows_with_themselves(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
