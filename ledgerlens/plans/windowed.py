"""Ordered and ranked views of the transactions.

Global orders (one order across the whole table) and per-account orders are
both computed from range blocks (see ``ledgerlens.operators.windows``), so
neither a window without a partition key nor a hot account lands in one
task.  Ties on every order key are broken by ``id``; ranks never are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.functions.columns import signed_amount
from ledgerlens.operators.windows import (
    global_lag,
    global_lead,
    global_moving_mean,
    ntile_from_index,
    running_sums,
    segment_ends,
    value_ranks,
)
from ledgerlens.plans.reports import customer_totals

def time_ascending(*also: str) -> list:
    """Oldest first (undated rows last), then by id, then by amount and ``also`` to fix remaining ties."""
    return [
        F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last(),
        F.col("amount").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in also],
    ]


def time_descending(*also: str) -> list:
    """Newest first (undated rows first), then by id descending, then amount and ``also`` descending."""
    return [
        F.col("created_at").desc_nulls_first(), F.col("id").desc_nulls_first(),
        F.col("amount").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in also],
    ]


def number_newest_first(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Number each account's transactions 1, 2, 3, ... from newest to oldest."""
    rows = txns.select("account_id", "id", "amount", "created_at", F.lit(1).alias("_one"))
    numbered = running_sums(rows, "account_id", time_descending(), ["_one"], blocks)
    return numbered.select("account_id", "id", "amount", "created_at", F.col("cum__one").cast("int").alias("rn"))


def running_total(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Cumulative unsigned amount per account, row by row in time order."""
    rows = txns.select("account_id", "id", "created_at", "amount")
    summed = running_sums(rows, "account_id", time_ascending(), ["amount"], blocks)
    return summed.select(
        "account_id", "id", "created_at", "amount", F.col("cum_amount").cast("decimal(38,2)").alias("running_total")
    )


def account_statement(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every transaction of each account in time order with the signed running balance (0 before any amount)."""
    rows = txns.filter(F.col("account_id").isNotNull()).select(
        "account_id", "id", "created_at", "type", "amount", signed_amount().alias("_signed")
    )
    summed = running_sums(rows, "account_id", time_ascending("type"), ["_signed"], blocks)
    return summed.select(
        "account_id", "id", "created_at", "type", "amount",
        F.coalesce("cum__signed", F.lit(0)).cast("decimal(38,2)").alias("running_balance"),
    )


def moving_average(txns: DataFrame, rows: int = 3, blocks: int | None = None) -> DataFrame:
    """Mean amount of each transaction and the ``rows - 1`` before it, in one global time order."""
    base = txns.select("id", "created_at", "amount")
    out = global_moving_mean(base, time_ascending(), "amount", preceding=rows - 1, out="moving_avg", blocks=blocks)
    return out.select("id", "created_at", "amount", "moving_avg")


def previous_amount_delta(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Previous amount in global time order (0 for the first row) and the difference to it."""
    base = txns.select("id", "created_at", "amount")
    out = global_lag(base, time_ascending(), "amount", default=F.lit(0), out="previous_amount", blocks=blocks)
    return out.select(
        "id", "created_at", "amount", "previous_amount",
        (F.col("amount") - F.col("previous_amount")).cast("decimal(19,2)").alias("difference"),
    )


def next_amount(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Next amount in global time order; null on the last row."""
    base = txns.select("id", "created_at", "amount")
    out = global_lead(base, time_ascending(), "amount", out="next_amount", blocks=blocks)
    return out.select("id", "created_at", "amount", "next_amount")


def first_and_last_amount(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every transaction with its account's first and last amount in time order (nulls kept)."""
    rows = txns.select("account_id", "id", "created_at", "amount")
    return segment_ends(
        rows, "account_id", time_ascending(), "amount", first="first_amount", last="last_amount", blocks=blocks
    )


def earlier_amount_stats(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per transaction: number and total amount of strictly earlier transactions of its account.

    Rows are reduced to one per (account, time) first; a per-account running
    sum over those, minus the row's own time, gives the strictly-earlier
    figures, which are joined back by (account, time).
    """
    dated = txns.filter(F.col("account_id").isNotNull() & F.col("created_at").isNotNull())
    per_time = dated.groupBy("account_id", "created_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count("amount").alias("_k"), F.sum("amount").alias("_s")
    )
    summed = running_sums(per_time, "account_id", [F.col("created_at").asc()], ["_n", "_k", "_s"], blocks)
    earlier_amounts = F.col("cum__k") - F.col("_k")
    earlier = summed.select(
        "account_id",
        "created_at",
        (F.col("cum__n") - F.col("_n")).alias("earlier_count"),
        F.when(earlier_amounts > 0, F.col("cum__s") - F.coalesce(F.col("_s"), F.lit(0))).alias("earlier_total"),
    )
    rows = txns.select("id", "account_id", "created_at", "amount")
    joined = rows.join(earlier, ["account_id", "created_at"], "left")
    return joined.select(
        "id",
        "account_id",
        "created_at",
        "amount",
        F.coalesce("earlier_count", F.lit(0)).cast("bigint").alias("earlier_count"),
        F.col("earlier_total").cast("decimal(38,2)").alias("earlier_total"),
    )


def customer_rank(txns: DataFrame, dense: bool = False, blocks: int | None = None) -> DataFrame:
    """Customers by total amount, highest first; ``rank`` leaves gaps after ties, ``dense_rank`` does not."""
    totals = customer_totals(txns, "total")
    ranked, _ = value_ranks(totals, "total", descending=True, tiebreak=[F.col("customer_id")], blocks=blocks)
    name = "dense_rank" if dense else "rank"
    return ranked.select("customer_id", "total", F.col("_dense_rank" if dense else "_rank").alias(name))


def customer_quartiles(txns: DataFrame, buckets: int = 4, blocks: int | None = None) -> DataFrame:
    """Customers split into ``buckets`` runs by total purchases ascending; the last holds the top."""
    totals = customer_totals(txns, "total_purchases")
    ranked, rows = value_ranks(
        totals, "total_purchases", descending=False,
        tiebreak=[F.col("customer_id").asc_nulls_last()], blocks=blocks,
    )
    return ranked.select("customer_id", "total_purchases", ntile_from_index("_g", rows, buckets).alias("quartile"))


def customer_percent_rank(txns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Customers by total amount ascending: (rank - 1) / (customers - 1), 0 for a single customer."""
    totals = customer_totals(txns, "total")
    ranked, rows = value_ranks(totals, "total", descending=False, tiebreak=[F.col("customer_id")], blocks=blocks)
    pct = (F.col("_rank") - 1).cast("double") / F.lit(float(max(rows - 1, 1)))
    return ranked.select("customer_id", "total", (pct if rows > 1 else F.lit(0.0)).alias("percent_rank"))


def largest_per_account(txns: DataFrame, n: int = 3) -> DataFrame:
    """Each account's transactions whose amount is among its ``n`` largest distinct amounts (ties kept).

    Distinct amounts are ranked, and Spark keeps the ``n`` first of each task
    before it gathers an account's.  The transactions then meet their amount's
    place in a plain join, which spreads an amount that very many share.
    """
    place = F.dense_rank().over(W.partitionBy("account_id").orderBy(F.col("amount").desc_nulls_first()))
    places = txns.select("account_id", "amount").distinct().withColumn("place", place).filter(F.col("place") <= n)
    t, p = txns.alias("t"), places.alias("p")
    same = F.col("t.account_id").eqNullSafe(F.col("p.account_id")) & F.col("t.amount").eqNullSafe(F.col("p.amount"))
    return t.join(p, same).select("t.account_id", "t.id", "t.amount", "t.created_at", F.col("place").cast("int").alias("place"))
