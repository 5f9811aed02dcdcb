"""Aggregations, joins and per-entity analyses of the ledger.

Aggregations run as partial (per partition) plus final aggregation, so a
key holding many rows is combined before it is shuffled.  Facts are reduced
per key before they meet a dimension table whose ids are unique.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.functions.columns import (
    CREDIT,
    DEBIT,
    amount_if,
    amount_if_else_zero,
    lookback,
    money_sum,
    money_sum_or_zero,
    ntz,
    signed_amount,
    truncate_time,
    weekday_sunday_zero,
)
from ledgerlens.plans.reports import duplicate_groups

# ---------------------------------------------------------------- aggregations


def account_totals(txns: DataFrame) -> DataFrame:
    """Per ``account_id`` (null is one group): unsigned ``total`` and ``tx_count``."""
    return txns.groupBy("account_id").agg(
        money_sum("amount").alias("total"), F.count(F.lit(1)).alias("tx_count")
    )


def accounts_above_total(txns: DataFrame, min_total: float = 10000) -> DataFrame:
    """Per-account total and count, keeping totals strictly above ``min_total``."""
    summary = account_totals(txns)
    return summary.filter(F.col("total") > F.lit(min_total)).select("account_id", "total", "tx_count")


def credit_debit_pivot(txns: DataFrame) -> DataFrame:
    """Per account: credits and debits with 0 for a missing type, and the signed balance."""
    return txns.groupBy("account_id").agg(
        money_sum(amount_if_else_zero(CREDIT)).alias("total_credits"),
        money_sum(amount_if_else_zero(DEBIT)).alias("total_debits"),
        money_sum(signed_amount()).alias("balance"),
    )


def credit_debit_filtered(txns: DataFrame) -> DataFrame:
    """Per account: credits and debits, null where the account has none of that type."""
    return txns.groupBy("account_id").agg(
        money_sum(amount_if(CREDIT)).alias("credits"), money_sum(amount_if(DEBIT)).alias("debits")
    )


def busy_accounts(txns: DataFrame, min_count: int = 10, min_total: float = 50000) -> DataFrame:
    """Accounts with more than ``min_count`` transactions and a total above ``min_total``."""
    summary = account_totals(txns)
    return summary.filter(
        (F.col("tx_count") > min_count) & (F.col("total") > F.lit(min_total))
    ).select("account_id", "tx_count", "total")


def totals_by_account_month_all(txns: DataFrame) -> DataFrame:
    """Totals per (account, month), per account and overall in one result.

    ``grouping_level`` tells a subtotal from a null key.  The upper levels add
    up the monthly totals, which Spark works out once for all three.  The
    overall row is produced even for an empty input.
    """
    monthly = txns.groupBy("account_id", truncate_time("month", "created_at").alias("month")).agg(money_sum("amount").alias("total"))
    no_account, no_month = F.lit(None).cast("string").alias("account_id"), F.lit(None).cast("timestamp_ntz").alias("month")
    per_account = monthly.groupBy("account_id").agg(money_sum("total").alias("total"))
    overall = monthly.agg(money_sum("total").alias("total"))
    return (
        monthly.select(F.lit("account_month").alias("grouping_level"), "account_id", "month", "total")
        .union(per_account.select(F.lit("account"), "account_id", no_month, "total"))
        .union(overall.select(F.lit("all"), no_account, no_month, "total"))
    )


def priority_totals(txns_with_priority: DataFrame) -> DataFrame:
    """Count and total per metadata priority (null is one group)."""
    return txns_with_priority.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("total")
    )


def weekday_hour_profile(txns: DataFrame) -> DataFrame:
    """Transaction count and amount by weekday (Sunday = 0) and hour of day."""
    return txns.groupBy(
        weekday_sunday_zero("created_at").alias("weekday"), F.hour("created_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("tx_count"), money_sum("amount").alias("total"))


def monthly_account_flows(txns: DataFrame) -> DataFrame:
    """Per account and month: credits, debits, other amounts, signed net and count."""
    is_credit, is_debit = F.col("type") == CREDIT, F.col("type") == DEBIT
    other = F.when(~F.coalesce(is_credit | is_debit, F.lit(False)), F.col("amount"))
    flows = txns.groupBy("account_id", truncate_time("month", "created_at").alias("month")).agg(
        money_sum_or_zero(amount_if(CREDIT)).alias("credits"),
        money_sum_or_zero(amount_if(DEBIT)).alias("debits"),
        money_sum_or_zero(other).alias("other"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    net = (F.col("credits") - F.col("debits") - F.col("other")).cast("decimal(38,2)")
    return flows.select("account_id", "month", "credits", "debits", "other", net.alias("net"), "tx_count")


def company_monthly_flows(companies: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per company and month: credit and debit totals and the count over its accounts' transactions.

    Transactions are first reduced per (account, month), then mapped to
    companies, so the join carries one row per account-month.
    """
    per_account = txns.groupBy("account_id", truncate_time("month", "created_at").alias("month")).agg(
        F.sum(amount_if(CREDIT)).alias("_c"), F.sum(amount_if(DEBIT)).alias("_d"),
        F.count(F.lit(1)).alias("_n"),
    )
    owners = accounts.select(F.col("id").alias("account_id"), "company_id")
    names = companies.select(F.col("id").alias("company_id"), "name")
    return (
        per_account.join(owners, "account_id")
        .join(names, "company_id")
        .groupBy("company_id", "name", "month")
        .agg(
            money_sum_or_zero("_c").alias("credits"),
            money_sum_or_zero("_d").alias("debits"),
            F.sum("_n").cast("bigint").alias("tx_count"),
        )
    )


def activity_lookback_counts(txns: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Per account id: transactions since 7 days, 30 days, 1 month and 1 year before ``as_of``.

    Each cutoff is a constant and rows after ``as_of`` count too.
    """
    cuts = {
        "n_7d": lookback(as_of, 7, "days"),
        "n_30d": lookback(as_of, 30, "days"),
        "n_1m": lookback(as_of, 1, "months"),
        "n_1y": lookback(as_of, 1, "years"),
    }
    return txns.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        *[F.count(F.when(F.col("created_at") >= ntz(cut), F.lit(1))).alias(name) for name, cut in cuts.items()]
    )


def enum_value_audit(accounts: DataFrame, txns: DataFrame, invoices: DataFrame) -> DataFrame:
    """Values of the enumerated text columns outside their listed values, with row counts."""
    # Listed values of each enumerated column.
    listed = {
        ("accounts", "status"): ["active", "inactive", "suspended"],
        ("txns", "type"): ["credit", "debit"],
        ("invoices", "status"): ["paid", "pending", "cancelled"],
    }
    tables = {"accounts": accounts, "txns": txns, "invoices": invoices}
    parts = []
    for (table, column), values in listed.items():
        c = F.col(column)
        off_list = tables[table].filter(c.isNull() | ~c.isin(values))
        parts.append(
            off_list.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- joins


def account_transactions(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Each account's name with the amount and time of every one of its transactions."""
    names = accounts.select(F.col("id").alias("account_id"), "name")
    rows = txns.select("account_id", "amount", "created_at")
    return rows.join(names, "account_id").select("name", "amount", "created_at")


def transactions_per_account_name(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions per account name, keeping names with none (namesakes merge).

    Counting per account first makes the join one row per account.
    """
    counts = txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        accounts.select(F.col("id").alias("account_id"), "name")
        .join(counts, "account_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tx_count"))
    )


def names_with_amounts_full(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Full outer join of accounts and transactions: names with amounts, unmatched kept on both sides.

    Written as transactions left-joined to accounts (matches and orphan
    transactions) plus accounts that no transaction names (an anti join
    against the distinct account ids).  Both parts tolerate a hot account:
    Spark splits it in a left join, not in a full outer one, and the anti join
    only sees one row per account.
    """
    names = accounts.select(F.col("id").alias("_aid"), "name")
    amounts = txns.select("account_id", "amount")
    by_account = names.withColumnRenamed("_aid", "account_id")
    matched = amounts.join(by_account, "account_id", "left").select("name", "amount")
    used = txns.select(F.col("account_id").alias("_used")).distinct()
    unused = names.join(used, names["_aid"] == used["_used"], "left_anti").select(
        "name", F.lit(None).cast("decimal(18,2)").alias("amount")
    )
    return matched.unionByName(unused)


def user_account_amounts_since(
    users: DataFrame, accounts: DataFrame, txns: DataFrame, since: str | _dt.datetime
) -> DataFrame:
    """Users with account numbers and transaction amounts at or after ``since``.

    Users and accounts are joined first (both one row per id), so the
    transactions meet a single join; a hot account, whose owner is then a
    hot user too, skews only that one.
    """
    recent = txns.filter(F.col("created_at") >= ntz(since)).select("account_id", "amount")
    holdings = accounts.select(F.col("id").alias("account_id"), F.col("user_id"), "number")
    people = users.select(F.col("id").alias("user_id"), "name")
    owned = holdings.join(people, "user_id").select("account_id", "name", "number")
    return recent.join(owned, "account_id").select("name", "number", "amount")


def user_portfolio_summary(users: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per user: number of accounts, their transactions and signed balance; zeros when none."""
    per_account = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(signed_amount()).alias("_b")
    )
    per_user = (
        accounts.select(F.col("id").alias("account_id"), "user_id")
        .join(per_account, "account_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("tx_count"),
            F.sum("_b").alias("balance"),
        )
    )
    return users.select(F.col("id").alias("user_id"), "name").join(per_user, "user_id", "left").select(
        "user_id",
        "name",
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce("balance", F.lit(0)).cast("decimal(38,2)").alias("balance"),
    )


def balance_reconciliation(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Stored account balance against the signed balance computed from transactions."""
    computed = txns.groupBy("account_id").agg(F.sum(signed_amount()).alias("_computed"))
    stored = accounts.select(F.col("id").alias("account_id"), "status", F.col("balance").alias("stored_balance"))
    joined = stored.join(computed, "account_id", "left")
    computed_balance = F.coalesce("_computed", F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "account_id",
        "status",
        "stored_balance",
        computed_balance.alias("computed_balance"),
        (F.col("stored_balance") - computed_balance).cast("decimal(38,2)").alias("difference"),
    )


def invoice_outstanding(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """For every invoice: amount paid by its payments, what is still outstanding, and the payment count."""
    paid = payments.groupBy("invoice_id").agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n")
    )
    joined = invoices.select(
        F.col("id").alias("invoice_id"), "user_id", "status", "amount"
    ).join(paid, "invoice_id", "left")
    paid_total = F.coalesce("_paid", F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "invoice_id",
        "user_id",
        "status",
        "amount",
        paid_total.alias("paid"),
        (F.col("amount") - paid_total).cast("decimal(38,2)").alias("outstanding"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("payment_count"),
    )


def duplicate_transaction_rows(txns: DataFrame, min_count: int = 2) -> DataFrame:
    """The individual rows of same-account, same-amount, same-day groups of at least ``min_count``.

    Groups are counted with a partial aggregation first; only the qualifying
    groups are joined back to the rows, null keys matching null keys.
    """
    keys = ["account_id", "amount", "day"]
    groups = duplicate_groups(txns, min_count).select(*[F.col(key).alias(f"_{key}") for key in keys], "repetitions")
    rows = txns.select("id", "account_id", "amount", "type", "created_at", F.to_date("created_at").alias("day"))
    joined = rows.join(groups, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return joined.select("id", "account_id", "amount", "type", "created_at", "repetitions")


def spend_quantiles_approx(txns: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles 0.01 to 0.99 of per-customer total spend.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the cost does not depend on the number of customers beyond one
    pass.  ``relative_error`` bounds the rank error of each value.
    """
    totals = (
        txns.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spend"))
        .filter(F.col("total_spend").isNotNull())
    )
    qs = [round(i / 100, 2) for i in range(1, 100)]
    accuracy = max(int(1 / relative_error), 1)
    sketch = totals.agg(F.percentile_approx("total_spend", qs, accuracy).alias("_values"))
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.value").cast("decimal(38,2)").alias("value"))


def account_sum_counts(txns: DataFrame) -> DataFrame:
    """Per account: sum of amounts, all rows (``COUNT(*)``) and rows with an amount (``COUNT(amount)``)."""
    return txns.groupBy("account_id").agg(
        money_sum("amount").alias("total"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("amount").alias("amount_count"),
    )


def account_activity_span(txns: DataFrame) -> DataFrame:
    """Per account: its earliest and latest transaction time."""
    return txns.groupBy("account_id").agg(
        F.min("created_at").alias("first_transaction"), F.max("created_at").alias("last_transaction")
    )


# Upper bounds, in whole days of age, of the invoice aging bands; older invoices fall in the last band.
AGING_BANDS = ((30, "0-30"), (60, "31-60"), (90, "61-90"))
OLDEST_BAND = "90+"


def invoice_aging_buckets(
    invoices: DataFrame, as_of: str | _dt.datetime, status: str = "pending"
) -> DataFrame:
    """Per user and age band: count and total of invoices of ``status`` created before ``as_of``.

    Age is the number of whole days from ``created_at`` to ``as_of``;
    invoices without a time or dated after ``as_of`` are left out.
    """
    moment = ntz(as_of)
    age = F.timestamp_diff("DAY", F.col("created_at"), moment)
    band = F.when(age <= AGING_BANDS[0][0], F.lit(AGING_BANDS[0][1]))
    for upper, label in AGING_BANDS[1:]:
        band = band.when(age <= upper, F.lit(label))
    band = band.otherwise(F.lit(OLDEST_BAND))
    return (
        invoices.filter((F.col("status") == status) & (F.col("created_at") <= moment))
        .groupBy("user_id", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), money_sum("amount").alias("total"))
    )


def invoice_status_mismatch(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose stored status contradicts their payments, with the reason.

    ``paid_short``: status 'paid' but less than the amount was paid;
    ``pending_settled``: status 'pending' but payments cover the amount (an
    invoice of amount 0 without payments is merely pending);
    ``cancelled_with_payments``: status 'cancelled' yet payments exist.
    """
    balance = invoice_outstanding(invoices, payments)
    issue = (
        F.when((F.col("status") == "paid") & (F.col("outstanding") > 0), F.lit("paid_short"))
        .when((F.col("status") == "pending") & (F.col("outstanding") <= 0) & (F.col("payment_count") > 0), F.lit("pending_settled"))
        .when((F.col("status") == "cancelled") & (F.col("payment_count") > 0), F.lit("cancelled_with_payments"))
    )
    return balance.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "invoice_id", "user_id", "status", "amount", "paid", "outstanding", "issue"
    )


def payment_delay_profile(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per user: payments made on their invoices, and the average and longest days from invoice to payment.

    Payments without a matching invoice, and payments or invoices without a
    time, are left out of the delays; a payment dated before its invoice
    counts with a negative delay.
    """
    billed = invoices.select(F.col("id").alias("invoice_id"), "user_id", F.col("created_at").alias("_billed"))
    delays = payments.join(billed, "invoice_id").select(
        "user_id", F.datediff(F.to_date("created_at"), F.to_date("_billed")).alias("_days")
    )
    return delays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.round(F.avg("_days"), 2).cast("decimal(12,2)").alias("avg_days"),
        F.max("_days").alias("max_days"),
    )


def company_balance_trend(companies: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per company and month: signed balance of its accounts' transactions and the change from the previous month.

    The previous month is the company's previous month that has rows (no gap
    filling); an undated group sorts last.  Transactions are reduced per
    (account, month) before meeting the dimension tables, and the window
    runs over one row per company and month.
    """
    per_account = txns.groupBy("account_id", truncate_time("month", "created_at").alias("month")).agg(
        F.sum(signed_amount()).alias("_b")
    )
    owners = accounts.select(F.col("id").alias("account_id"), "company_id")
    names = companies.select(F.col("id").alias("company_id"), "name")
    monthly = (
        per_account.join(owners, "account_id")
        .join(names, "company_id")
        .groupBy("company_id", "name", "month")
        .agg(money_sum("_b").alias("balance"))
    )
    in_order = W.partitionBy("company_id").orderBy(F.col("month").asc_nulls_last())
    previous = F.lag("balance").over(in_order).cast("decimal(38,2)")
    return monthly.withColumn("previous_balance", previous).withColumn(
        "change", (F.col("balance") - F.col("previous_balance")).cast("decimal(38,2)")
    )
