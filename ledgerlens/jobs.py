"""Runnable jobs: each reads the ledger tables under ``location`` and returns a result.

Every job has the signature ``(spark, location) -> DataFrame`` and uses the
library's default parameters; the functions it calls take the parameters
explicitly.  Jobs whose result is a report or a laid-out table write it as a
table first and return the table as read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import hierarchy, layout
from ledgerlens.plans import activity, forecast, ledger, loading, metadata, reports, scalars, versions, windowed
from ledgerlens.plans import risk_history as history
from ledgerlens.plans.report_run import run_reports
from ledgerlens.sources.sinks import save_table
from ledgerlens.sources.tables import LEDGER_SCHEMAS, read_table, read_tables, table_version
from ledgerlens.streaming import ledger_streams

# The moment the reports treat as "now", and the lower date bound of the
# recent-activity queries.
AS_OF = "2026-04-01 00:00:00"
SINCE = "2026-01-01 00:00:00"
# The moment up to which the payment forecast knows the ledger, and the dates of the risk history.
FORECAST_AS_OF = "2026-01-01 00:00:00"
HISTORY_DATES = history.month_starts((2023, 2), (2026, 4))
CONTAINS_PATTERN = {"priority": "urgent", "tags": ["intl"]}


def _txns(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "txns")


# ---------------------------------------------------------------- finance reports


def top_accounts_by_balance(spark: SparkSession, location: str) -> DataFrame:
    result = reports.top_accounts_by_balance(read_table(spark, location, "accounts"), _txns(spark, location))
    return save_table(result, "top_accounts_by_balance", order=[F.col("balance").desc_nulls_first()])


def overdue_invoices(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    result = reports.overdue_invoices(
        read_table(spark, location, "users"), read_table(spark, location, "invoices"), as_of
    )
    return save_table(result, "overdue_invoices", order=[F.col("pending_total").desc_nulls_first()])


def companies_at_risk(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    result = reports.companies_at_risk(
        read_table(spark, location, "companies"), read_table(spark, location, "accounts"),
        _txns(spark, location), as_of,
    )
    return save_table(result, "companies_at_risk", order=[F.col("negative_accounts").desc_nulls_first()])


def overdrawn_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    result = reports.overdrawn_active_accounts(read_table(spark, location, "accounts"), _txns(spark, location))
    return save_table(result, "overdrawn_active_accounts", order=[F.col("balance").asc_nulls_last()])


def latest_transaction(spark: SparkSession, location: str) -> DataFrame:
    return save_table(reports.latest_transaction(_txns(spark, location)), "latest_transaction")


def negative_balances(spark: SparkSession, location: str) -> DataFrame:
    return save_table(reports.negative_balances(_txns(spark, location)), "negative_balances")


def duplicate_transactions(spark: SparkSession, location: str) -> DataFrame:
    return save_table(
        reports.duplicate_transactions(_txns(spark, location)), "duplicate_transactions",
        order=[F.col("repetitions").desc_nulls_first()],
    )


def top_customers_per_category(spark: SparkSession, location: str) -> DataFrame:
    return save_table(
        reports.top_customers_per_category(_txns(spark, location), read_table(spark, location, "customers")),
        "top_customers_per_category",
    )


def month_over_month(spark: SparkSession, location: str) -> DataFrame:
    return save_table(
        reports.month_over_month(_txns(spark, location)), "month_over_month",
        order=[F.col("month").asc_nulls_last()],
    )


def dormant_accounts(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    result = reports.dormant_accounts(read_table(spark, location, "accounts"), _txns(spark, location), as_of)
    return save_table(result, "dormant_accounts")


def spend_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return save_table(reports.spend_percentiles(_txns(spark, location)), "spend_percentiles")


def account_first_last_transaction(spark: SparkSession, location: str) -> DataFrame:
    return reports.first_and_last_transaction(_txns(spark, location))


def report_run(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return run_reports(spark, location, as_of)


# ---------------------------------------------------------------- aggregations


def cte_summary_filter(spark: SparkSession, location: str) -> DataFrame:
    return ledger.accounts_above_total(_txns(spark, location), min_total=10000)


def agg_conditional_pivot(spark: SparkSession, location: str) -> DataFrame:
    return ledger.credit_debit_pivot(_txns(spark, location))


def agg_filtered(spark: SparkSession, location: str) -> DataFrame:
    return ledger.credit_debit_filtered(_txns(spark, location))


def agg_having(spark: SparkSession, location: str) -> DataFrame:
    return ledger.busy_accounts(_txns(spark, location), min_count=10, min_total=50000)


def agg_grouping_sets(spark: SparkSession, location: str) -> DataFrame:
    return ledger.totals_by_account_month_all(_txns(spark, location))


def weekday_hour_profile(spark: SparkSession, location: str) -> DataFrame:
    return ledger.weekday_hour_profile(_txns(spark, location))


def monthly_account_flows(spark: SparkSession, location: str) -> DataFrame:
    return ledger.monthly_account_flows(_txns(spark, location))


def company_monthly_flows(spark: SparkSession, location: str) -> DataFrame:
    return ledger.company_monthly_flows(
        read_table(spark, location, "companies"), read_table(spark, location, "accounts"), _txns(spark, location)
    )


def company_balance_trend(spark: SparkSession, location: str) -> DataFrame:
    return ledger.company_balance_trend(
        read_table(spark, location, "companies"), read_table(spark, location, "accounts"), _txns(spark, location)
    )


def user_portfolio_summary(spark: SparkSession, location: str) -> DataFrame:
    return ledger.user_portfolio_summary(
        read_table(spark, location, "users"), read_table(spark, location, "accounts"), _txns(spark, location)
    )


def activity_lookback_counts(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return ledger.activity_lookback_counts(_txns(spark, location), as_of)


def enum_value_audit(spark: SparkSession, location: str) -> DataFrame:
    result = ledger.enum_value_audit(
        read_table(spark, location, "accounts"), _txns(spark, location), read_table(spark, location, "invoices")
    )
    return save_table(result, "enum_value_audit")


def balance_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    result = ledger.balance_reconciliation(read_table(spark, location, "accounts"), _txns(spark, location))
    return save_table(result, "balance_reconciliation")


def invoice_outstanding(spark: SparkSession, location: str) -> DataFrame:
    result = ledger.invoice_outstanding(read_table(spark, location, "invoices"), read_table(spark, location, "payments"))
    return save_table(result, "invoice_outstanding")


def invoice_aging_buckets(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return ledger.invoice_aging_buckets(read_table(spark, location, "invoices"), as_of)


def invoice_status_mismatch(spark: SparkSession, location: str) -> DataFrame:
    result = ledger.invoice_status_mismatch(
        read_table(spark, location, "invoices"), read_table(spark, location, "payments")
    )
    return save_table(result, "invoice_status_mismatch")


def payment_delay_profile(spark: SparkSession, location: str) -> DataFrame:
    return ledger.payment_delay_profile(read_table(spark, location, "invoices"), read_table(spark, location, "payments"))


def duplicate_transaction_rows(spark: SparkSession, location: str) -> DataFrame:
    return ledger.duplicate_transaction_rows(_txns(spark, location))


def spend_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    return ledger.spend_quantiles_approx(_txns(spark, location))


def agg_sum_count(spark: SparkSession, location: str) -> DataFrame:
    return ledger.account_sum_counts(_txns(spark, location))


def agg_min_max(spark: SparkSession, location: str) -> DataFrame:
    return ledger.account_activity_span(_txns(spark, location))


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, location: str) -> DataFrame:
    return ledger.account_transactions(read_table(spark, location, "accounts"), _txns(spark, location))


def join_left_count(spark: SparkSession, location: str) -> DataFrame:
    return ledger.transactions_per_account_name(read_table(spark, location, "accounts"), _txns(spark, location))


def join_full_outer(spark: SparkSession, location: str) -> DataFrame:
    return ledger.names_with_amounts_full(read_table(spark, location, "accounts"), _txns(spark, location))


def join_multiway(spark: SparkSession, location: str) -> DataFrame:
    return ledger.user_account_amounts_since(
        read_table(spark, location, "users"), read_table(spark, location, "accounts"), _txns(spark, location), SINCE
    )


# ---------------------------------------------------------------- windows


def window_row_number(spark: SparkSession, location: str) -> DataFrame:
    return windowed.number_newest_first(_txns(spark, location))


def window_rank(spark: SparkSession, location: str) -> DataFrame:
    return windowed.customer_rank(_txns(spark, location), dense=False)


def window_dense_rank(spark: SparkSession, location: str) -> DataFrame:
    return windowed.customer_rank(_txns(spark, location), dense=True)


def window_running_total(spark: SparkSession, location: str) -> DataFrame:
    return windowed.running_total(_txns(spark, location))


def window_moving_average(spark: SparkSession, location: str) -> DataFrame:
    return windowed.moving_average(_txns(spark, location))


def window_lag_delta(spark: SparkSession, location: str) -> DataFrame:
    return windowed.previous_amount_delta(_txns(spark, location))


def window_lead(spark: SparkSession, location: str) -> DataFrame:
    return windowed.next_amount(_txns(spark, location))


def window_first_last(spark: SparkSession, location: str) -> DataFrame:
    return windowed.first_and_last_amount(_txns(spark, location))


def window_ntile(spark: SparkSession, location: str) -> DataFrame:
    return windowed.customer_quartiles(_txns(spark, location), buckets=4)


def earlier_amount_stats(spark: SparkSession, location: str) -> DataFrame:
    return windowed.earlier_amount_stats(_txns(spark, location))


def account_statement(spark: SparkSession, location: str) -> DataFrame:
    return windowed.account_statement(_txns(spark, location))


def window_percent_rank(spark: SparkSession, location: str) -> DataFrame:
    return windowed.customer_percent_rank(_txns(spark, location))


def top_n_with_ties(spark: SparkSession, location: str) -> DataFrame:
    return windowed.largest_per_account(_txns(spark, location), n=3)


# ---------------------------------------------------------------- hierarchy


def hierarchy_levels(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.hierarchy_levels(read_table(spark, location, "categories"))


def category_paths(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.category_paths(read_table(spark, location, "categories"))


def category_subtree_sizes(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.subtree_sizes(read_table(spark, location, "categories"))


# ---------------------------------------------------------------- scalar expressions


def date_truncate(spark: SparkSession, location: str) -> DataFrame:
    return scalars.truncated_times(_txns(spark, location))


def date_extract(spark: SparkSession, location: str) -> DataFrame:
    return scalars.time_parts(_txns(spark, location))


def null_coalesce(spark: SparkSession, location: str) -> DataFrame:
    return scalars.accounts_with_defaults(read_table(spark, location, "accounts"))


def null_safe_divide(spark: SparkSession, location: str) -> DataFrame:
    return scalars.unit_amounts(_txns(spark, location))


def string_case(spark: SparkSession, location: str) -> DataFrame:
    return scalars.user_name_email_case(read_table(spark, location, "users"))


def string_trim_length(spark: SparkSession, location: str) -> DataFrame:
    return scalars.trimmed_emails(read_table(spark, location, "users"))


def string_substring(spark: SparkSession, location: str) -> DataFrame:
    return scalars.number_prefixes(read_table(spark, location, "accounts"))


def string_concat(spark: SparkSession, location: str) -> DataFrame:
    return scalars.account_labels(read_table(spark, location, "accounts"))


def cast_types(spark: SparkSession, location: str) -> DataFrame:
    return scalars.account_casts(read_table(spark, location, "accounts"))


# ---------------------------------------------------------------- JSON metadata


def json_field(spark: SparkSession, location: str) -> DataFrame:
    return metadata.risk_and_priority_json(_txns(spark, location))


def json_field_text(spark: SparkSession, location: str) -> DataFrame:
    return metadata.priority_and_score_text(_txns(spark, location))


def json_contains(spark: SparkSession, location: str) -> DataFrame:
    return metadata.containing(_txns(spark, location), CONTAINS_PATTERN)


def json_contains_indexed(spark: SparkSession, location: str) -> DataFrame:
    """Containment search narrowed through the metadata postings, rechecked exactly.

    The postings are written by the first search over the table's present files; later ones read them.
    """
    txns = _txns(spark, location)
    name = f"txns_metadata_postings_{table_version(spark, location, 'txns')}"
    postings = spark.table(name) if spark.catalog.tableExists(name) else layout.json_postings(txns, name)
    return layout.contains_via_postings(txns, postings, "metadata", CONTAINS_PATTERN)


def metadata_priority_totals(spark: SparkSession, location: str) -> DataFrame:
    return metadata.priority_totals(_txns(spark, location))


# ---------------------------------------------------------------- layouts and lookups


def layout_by_key(spark: SparkSession, location: str) -> DataFrame:
    return layout.bucket_by_key(_txns(spark, location), "txns_by_account", key="account_id", buckets=64)


def layout_by_key_and_time(spark: SparkSession, location: str) -> DataFrame:
    table, _ = layout.cluster_by_key_and_time(_txns(spark, location), "txns_by_account_time")
    return table


def layout_filtered_subset(spark: SparkSession, location: str) -> DataFrame:
    return layout.filtered_subset(_txns(spark, location), "active_txns_by_account", F.col("status") == "active")


def layout_json_postings(spark: SparkSession, location: str) -> DataFrame:
    return layout.json_postings(_txns(spark, location), "txns_metadata_postings")


def account_history_lookup(spark: SparkSession, location: str) -> DataFrame:
    """History after ``SINCE`` of the account with the most transactions."""
    txns = _txns(spark, location)
    busiest = metadata.most_frequent(txns, "account_id")
    return metadata.account_history(txns, busiest, SINCE)


# ---------------------------------------------------------------- streams


def stream_account_balances(spark: SparkSession, location: str) -> DataFrame:
    return save_table(ledger_streams.account_balances(spark, location), "stream_account_balances")


def stream_latest_transaction(spark: SparkSession, location: str) -> DataFrame:
    return save_table(ledger_streams.latest_per_account(spark, location), "stream_latest_transaction")


def stream_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    return save_table(ledger_streams.daily_totals(spark, location), "stream_daily_totals")


def stream_duplicate_alerts(spark: SparkSession, location: str) -> DataFrame:
    return save_table(ledger_streams.duplicate_alerts(spark, location), "stream_duplicate_alerts")


def stream_invoice_settlement(spark: SparkSession, location: str) -> DataFrame:
    return save_table(ledger_streams.invoice_settlement(spark, location), "stream_invoice_settlement")


# ---------------------------------------------------------------- behaviour over time


def unusual_amounts(spark: SparkSession, location: str) -> DataFrame:
    return activity.unusual_amounts(_txns(spark, location))


def monthly_balances(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return activity.monthly_balances(_txns(spark, location), as_of)


def account_retention(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return activity.account_retention(_txns(spark, location), as_of)


def current_transactions(spark: SparkSession, location: str) -> DataFrame:
    return save_table(versions.current_versions(_txns(spark, location)), "current_transactions")


def payment_forecast(spark: SparkSession, location: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    return forecast.payment_forecast(*read_tables(spark, location, "invoices", "payments"), as_of)


def risk_history(spark: SparkSession, location: str, dates: Sequence[str | datetime] = HISTORY_DATES) -> DataFrame:
    """Put the risks at ``dates`` into the history table and return their rows."""
    tables = read_tables(spark, location, "users", "invoices", "companies", "accounts", "txns")
    found = history.risk_history(*tables, dates)
    return history.keep_history(spark, found).join(found.select("as_of"), "as_of", "left_semi")


def ledger_load(spark: SparkSession, location: str) -> DataFrame:
    """Publish all ledger tables, set rows with broken links aside and return the count of each link."""
    tables = loading.publish({name: read_table(spark, location, name) for name in LEDGER_SCHEMAS})
    counts, review = loading.check_links(tables)
    save_table(review, "ledger_review")
    return save_table(counts, "ledger_links")
