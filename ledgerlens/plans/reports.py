"""The eleven finance reports over the ledger.

Each report is a function from DataFrames to a DataFrame with keyword
parameters for its thresholds.  Facts are aggregated per account before any
join with a dimension table (ids are unique there), so joins see one row per
account instead of one per transaction and a hot account never reaches a
join as a skewed key.  Text compares exactly, so ``'Active'`` is not
``'active'``; NULL sorts last ascending and first descending.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.functions.columns import (
    ACTIVE,
    CREDIT,
    DEBIT,
    PENDING,
    amount_if,
    amount_if_else_zero,
    lookback,
    money_sum,
    money_sum_or_zero,
    ntz,
    percent_change,
    signed_amount,
    truncate_time,
)
from ledgerlens.operators.windows import ntile_from_index, value_ranks

REPORTS = (
    "top_accounts_by_balance",
    "overdue_invoices",
    "companies_at_risk",
    "overdrawn_active_accounts",
    "latest_transaction",
    "negative_balances",
    "duplicate_transactions",
    "top_customers_per_category",
    "month_over_month",
    "dormant_accounts",
    "spend_percentiles",
)


def account_summary(txns: DataFrame) -> DataFrame:
    """Per ``account_id`` (null is one group), every per-account figure the reports use, in one pass.

    ``total_credits`` and ``total_debits`` count other types as 0, ``balance``
    is the signed sum, ``tx_count`` the rows, ``last_transaction`` the latest
    time and ``_newest`` the newest row (a null time counting as newest, then
    the highest id).  A report that uses only some columns computes only
    those, since Spark prunes unused aggregates.
    """
    newest = F.max(
        F.struct(
            F.col("created_at").isNull().alias("_undated"), F.col("created_at"), F.col("id"),
            F.col("amount"), F.col("type"),
        )
    )
    return txns.groupBy("account_id").agg(
        money_sum(amount_if_else_zero(CREDIT)).alias("total_credits"),
        money_sum(amount_if_else_zero(DEBIT)).alias("total_debits"),
        money_sum(signed_amount()).alias("balance"),
        F.count(F.lit(1)).alias("tx_count"),
        F.max("created_at").alias("last_transaction"),
        newest.alias("_newest"),
    )


def signed_balances(txns: DataFrame) -> DataFrame:
    """Per ``account_id`` (null is one group): ``balance`` = sum of signed amounts, and ``tx_count``."""
    return txns.groupBy("account_id").agg(
        money_sum(signed_amount()).alias("balance"), F.count(F.lit(1)).alias("tx_count")
    )


def top_accounts_by_balance(
    accounts: DataFrame, txns: DataFrame, n: int = 5, status: str = ACTIVE, summary: DataFrame | None = None
) -> DataFrame:
    """Accounts of one status whose credit-minus-debit balance is among the ``n`` highest distinct ones.

    Ties share a place, so more than ``n`` rows can return.
    """
    per_account = (summary if summary is not None else account_summary(txns)).select(
        "account_id", "total_credits", "total_debits", "tx_count"
    )
    chosen = accounts.filter(F.col("status") == status).select(F.col("id").alias("account_id"), "name")
    joined = per_account.join(chosen, "account_id").withColumn(
        "balance", (F.col("total_credits") - F.col("total_debits")).cast("decimal(38,2)")
    )
    return (
        keep_top_distinct(joined, "balance", n)
        .select("account_id", "name", "total_credits", "total_debits", "balance", "tx_count")
        .orderBy(F.col("balance").desc_nulls_first())
    )


def keep_top_distinct(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is among the ``n`` highest distinct values (null ranks highest), ties kept.

    Each task finds its own ``n`` highest distinct values; the least of the
    overall ``n`` is the bar that the rows are then filtered by.
    """
    highest = df.select(value).distinct().orderBy(F.col(value).desc_nulls_first()).limit(n)
    bar = highest.agg(F.min(value)).scalar()
    return df.filter(F.col(value).isNull() | (F.col(value) >= bar))


def overdue_invoices(
    users: DataFrame, invoices: DataFrame, as_of: str | _dt.datetime, days: int = 30, status: str = PENDING
) -> DataFrame:
    """Users with invoices of ``status`` created strictly before ``as_of - days``; largest total first."""
    cutoff = ntz(lookback(as_of, days, "days"))
    per_user = (
        invoices.filter((F.col("status") == status) & (F.col("created_at") < cutoff))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("pending_count"),
            money_sum("amount").alias("pending_total"),
            F.min("created_at").alias("oldest_pending"),
        )
    )
    people = users.select(F.col("id").alias("user_id"), "name", "email")
    return (
        per_user.join(people, "user_id")
        .select("user_id", "name", "email", "pending_count", "pending_total", "oldest_pending")
        .orderBy(F.col("pending_total").desc_nulls_first())
    )


def companies_at_risk(
    companies: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    as_of: str | _dt.datetime,
    days: int = 30,
    ratio: float = 2,
) -> DataFrame:
    """Companies with a negative stored balance, or recent debits above ``ratio`` x recent credits.

    The two company-level figures are aggregated separately and then joined,
    so a negative account is never counted once per transaction.
    """
    cutoff = ntz(lookback(as_of, days, "days"))
    negatives = accounts.groupBy("company_id").agg(
        F.count(F.when(F.col("balance") < 0, F.lit(1))).alias("negative_accounts")
    )
    recent_per_account = (
        txns.filter(F.col("created_at") >= cutoff)
        .groupBy("account_id")
        .agg(F.sum(amount_if(CREDIT)).alias("_c"), F.sum(amount_if(DEBIT)).alias("_d"))
    )
    owners = accounts.select(F.col("id").alias("account_id"), "company_id")
    recent = (
        recent_per_account.join(owners, "account_id")
        .groupBy("company_id")
        .agg(money_sum_or_zero("_c").alias("total_credits"), money_sum_or_zero("_d").alias("total_debits"))
    )
    base = companies.select(F.col("id").alias("company_id"), "name", "industry").join(negatives, "company_id")
    combined = base.join(recent, "company_id", "left").select(
        "company_id",
        "name",
        "industry",
        F.col("negative_accounts").cast("bigint").alias("negative_accounts"),
        F.coalesce("total_credits", F.lit(0)).cast("decimal(38,2)").alias("total_credits"),
        F.coalesce("total_debits", F.lit(0)).cast("decimal(38,2)").alias("total_debits"),
    )
    negative = F.col("negative_accounts") > 0
    heavy = F.col("total_debits") > F.col("total_credits") * F.lit(ratio)
    reason = (
        F.when(negative & heavy, F.lit("both"))
        .when(negative, F.lit("negative_balance"))
        .when(heavy, F.lit("high_debits"))
    )
    return (
        combined.withColumn("risk_reason", reason)
        .filter(F.col("risk_reason").isNotNull())
        .orderBy(F.col("negative_accounts").desc_nulls_first())
    )


def overdrawn_active_accounts(
    accounts: DataFrame, txns: DataFrame, status: str = ACTIVE, summary: DataFrame | None = None
) -> DataFrame:
    """Accounts of one status with at least one transaction and a signed balance below 0, lowest first."""
    chosen = accounts.filter(F.col("status") == status).select(F.col("id").alias("account_id"), "name")
    return (
        (summary if summary is not None else account_summary(txns))
        .filter(F.col("balance") < 0)
        .join(chosen, "account_id")
        .select("account_id", "name", "balance")
        .orderBy(F.col("balance").asc_nulls_last())
    )


def latest_transaction(txns: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Exactly one row per ``account_id``: its newest transaction.

    Newest means first by ``created_at`` descending (a null time counts as
    newest) and then ``id`` descending.  This is a max over a struct, which
    Spark aggregates partially on each partition before shuffling, so a hot
    account costs no more than any other.
    """
    per_account = summary if summary is not None else account_summary(txns)
    return per_account.select(
        "account_id", "_newest.id", "_newest.amount", "_newest.created_at", "_newest.type"
    )


def negative_balances(txns: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Every transaction account id whose signed balance is below 0, known account or not."""
    per_account = summary if summary is not None else account_summary(txns)
    return per_account.filter(F.col("balance") < 0).select("account_id", "balance")


def duplicate_groups(txns: DataFrame, min_count: int = 2) -> DataFrame:
    """Groups of the same account, amount and calendar day with at least ``min_count`` rows."""
    return (
        txns.groupBy("account_id", "amount", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("repetitions"))
        .filter(F.col("repetitions") >= min_count)
    )


def duplicate_transactions(txns: DataFrame, min_count: int = 2) -> DataFrame:
    """Suspicious repeats: same account, amount and day at least ``min_count`` times, most repeated first."""
    return duplicate_groups(txns, min_count).orderBy(F.col("repetitions").desc_nulls_first())


def top_customers_per_category(
    txns: DataFrame, customers: DataFrame, n: int = 3, on: str = "account_id"
) -> DataFrame:
    """Per customer category, the customers whose spend is among the ``n`` highest distinct totals.

    Transactions join customer profiles on ``txns[on] = customers.id``.  They
    are first summed per (join key, customer), which collapses a hot account
    before the join; the per-category rank keeps only candidates in each
    partition before its shuffle.
    """
    partial = txns.groupBy(on, "customer_id").agg(F.sum("amount").alias("_part"))
    profiles = customers.select(F.col("id").alias(on), "category")
    totals = (
        partial.join(profiles, on)
        .groupBy("category", "customer_id")
        .agg(money_sum("_part").alias("total"))
    )
    place = F.dense_rank().over(W.partitionBy("category").orderBy(F.col("total").desc_nulls_first()))
    return totals.withColumn("_place", place).filter(F.col("_place") <= n).select("category", "customer_id", "total")


def month_over_month(txns: DataFrame, unit: str = "month") -> DataFrame:
    """Total amount per calendar period with the previous period's total and the percent change.

    The previous period is the previous one that has rows; gaps are not
    filled.  The window runs over one row per period, a table whose size is
    set by the time span, not by the number of transactions.
    """
    totals = txns.groupBy(truncate_time(unit, "created_at").alias("month")).agg(money_sum("amount").alias("total"))
    in_order = W.orderBy(F.col("month").asc_nulls_last())
    previous = F.lag("total").over(in_order)
    return (
        totals.withColumn("previous_total", previous.cast("decimal(38,2)"))
        .withColumn("change_pct", percent_change("total", "previous_total"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def dormant_accounts(
    accounts: DataFrame, txns: DataFrame, as_of: str | _dt.datetime, days: int = 30,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Accounts whose last transaction is strictly before ``as_of - days``, or that have none."""
    cutoff = ntz(lookback(as_of, days, "days"))
    per_account = summary if summary is not None else account_summary(txns)
    last = per_account.select("account_id", "last_transaction")
    return (
        accounts.select("id", "name")
        .join(last, F.col("id") == F.col("account_id"), "left")
        .filter((F.col("last_transaction") < cutoff) | F.col("last_transaction").isNull())
        .select("id", "name", "last_transaction")
    )


def customer_totals(txns: DataFrame, out: str = "total") -> DataFrame:
    """Per ``customer_id`` (null is one group): sum of amounts over all types."""
    return txns.groupBy("customer_id").agg(money_sum("amount").alias(out))


def spend_percentiles(txns: DataFrame, buckets: int = 100, blocks: int | None = None) -> DataFrame:
    """Each customer's total spend with its percent rank and its ascending percentile bucket.

    Ranks come from a global order cut into range blocks, so no single task
    sees all customers.
    """
    totals = customer_totals(txns, "total_spend")
    ranked, rows = value_ranks(
        totals, "total_spend", descending=False,
        tiebreak=[F.col("customer_id").asc_nulls_last()], blocks=blocks,
    )
    pct = (F.col("_rank") - 1).cast("double") / F.lit(float(max(rows - 1, 1)))
    return ranked.select(
        "customer_id",
        "total_spend",
        (pct if rows > 1 else F.lit(0.0)).alias("percentile"),
        ntile_from_index("_g", rows, buckets).alias("bucket"),
    )


def first_and_last_transaction(txns: DataFrame) -> DataFrame:
    """Per ``account_id``: its first and its last transaction in time order (undated rows last).

    A min and a max over (undated, time, id) structs, aggregated partially
    per partition, so a hot account costs no more than any other.
    """
    def ends(fn):
        return fn(F.struct(
            F.col("created_at").isNull().alias("_undated"), F.col("created_at"), F.col("id"),
            F.col("amount"), F.col("type"),
        ))

    return txns.groupBy("account_id").agg(ends(F.min).alias("_f"), ends(F.max).alias("_l")).select(
        "account_id",
        F.col("_f.id").alias("first_id"), F.col("_f.created_at").alias("first_at"), F.col("_f.amount").alias("first_amount"),
        F.col("_l.id").alias("last_id"), F.col("_l.created_at").alias("last_at"), F.col("_l.amount").alias("last_amount"),
    )
