"""How the ledger's risks developed: figures of three reports at many dates, from one pass over the tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import CREDIT, DEBIT, PENDING, amount_if, ntz, parse_time
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.sinks import save_table

TABLE = "risk_history"


def month_starts(first: tuple[int, int], last: tuple[int, int]) -> list[_dt.datetime]:
    """The first instant of every month from ``first`` to ``last``, given as (year, month)."""
    numbers = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])
    return [_dt.datetime(n // 12, n % 12 + 1, 1) for n in numbers]


def risk_history(
    users: DataFrame,
    invoices: DataFrame,
    companies: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    dates: Sequence[str | _dt.datetime],
    days: int = 30,
    ratio: float = 2,
) -> DataFrame:
    """One row per date in ``dates`` with the overdue, at-risk and dormant figures of that moment.

    Each date sees the rows created before it, and undated ones; statuses and
    stored balances are today's.  What holds from some date on (an invoice is
    overdue, an account exists) is counted once, at the first such date, and
    added up over the dates.  Transactions are copied only to the dates whose
    last ``days`` they fall in, and summed per account before any join.
    """
    spark = users.sparkSession
    ensure_checkpoint_dir(spark)
    moments = sorted({parse_time(date) for date in dates})
    all_dates, ago = F.array(*map(ntz, moments)), F.make_dt_interval(F.lit(days))
    last = len(moments)

    def since(created: Column, older: bool = False) -> Column:
        """The number of dates before the first one that sees a row, or sees it ``days`` old."""
        seen = lambda date: created < (date - ago if older else date)
        return F.size(F.filter(all_dates, lambda date: ~F.coalesce(seen(date), F.lit(not older))))

    people = users.select(F.col("id").alias("user_id"), since(F.col("created_at")).alias("known"))
    pending = invoices.filter(F.col("status") == PENDING).groupBy("user_id", since(F.col("created_at"), True).alias("at")).agg(F.sum("amount").alias("amount"))
    overdue = pending.join(people, "user_id").withColumn("at", F.greatest("at", "known")).groupBy("user_id", "at").agg(F.sum("amount").alias("amount"))
    totals = overdue.groupBy("at").agg(F.sum("amount").alias("overdue_total"))
    late_users = overdue.groupBy("user_id").agg(F.min("at").alias("at")).groupBy("at").agg(F.count("*").alias("overdue_users"))

    held = accounts.select(F.col("id").alias("account_id"), "company_id", since(F.col("created_at")).alias("known"), (F.col("balance") < 0).alias("below"))
    firms = companies.select(F.col("id").alias("company_id"), since(F.col("created_at")).alias("founded"))
    recent = F.filter(F.sequence(F.lit(0), F.lit(last - 1)), lambda i: (F.col("created_at") < all_dates[i]) & (F.col("created_at") >= all_dates[i] - ago))
    active = (
        txns.select("account_id", "amount", "type", F.explode(recent).alias("at"))
        .groupBy("account_id", "at")
        .agg(F.sum(amount_if(CREDIT)).alias("credits"), F.sum(amount_if(DEBIT)).alias("debits"))
        .join(held, "account_id")
        .filter(F.col("known") <= F.col("at"))
        .select("account_id", "company_id", "at", "credits", "debits")
        .checkpoint()
    )
    zero = F.lit(0)
    heavy = (
        active.groupBy("company_id", "at")
        .agg(F.coalesce(F.sum("credits"), zero).alias("credits"), F.coalesce(F.sum("debits"), zero).alias("debits"))
        .filter(F.col("debits") > F.col("credits") * F.lit(ratio))
        .select("company_id", "at", F.lit(1).alias("heavy"))
    )
    below = held.filter("below").groupBy("company_id").agg(F.min("known").alias("known")).filter(F.col("known") < last)
    below = below.select("company_id", F.explode(F.sequence("known", F.lit(last - 1))).alias("at"), F.lit(0).alias("heavy"))
    risky = (
        heavy.union(below)
        .groupBy("company_id", "at")
        .agg(F.max("heavy").alias("heavy"))
        .join(firms, "company_id")
        .filter(F.col("founded") <= F.col("at"))
        .groupBy("at")
        .agg(F.count("*").alias("companies_at_risk"), F.sum("heavy").alias("high_debit_companies"))
    )
    existing = held.groupBy(F.col("known").alias("at")).agg(F.count("*").alias("accounts"))
    in_use = active.groupBy("at").agg(F.count("*").alias("in_use"))

    # From here on there is one row per date.
    found: dict[str, list] = {}
    for figures in (totals, late_users, risky, existing, in_use):
        for row in figures.collect():
            for name, value in row.asDict().items():
                if name != "at" and row["at"] < last:
                    found.setdefault(name, [0] * last)[row["at"]] = value or 0
    of = lambda name: found.get(name, [0] * last)
    upto = lambda name, i: sum(of(name)[: i + 1])
    rows = [
        (date, upto("overdue_users", i), upto("overdue_total", i), of("companies_at_risk")[i], of("high_debit_companies")[i], upto("accounts", i) - of("in_use")[i])
        for i, date in enumerate(moments)
    ]
    schema = "as_of timestamp_ntz, overdue_users bigint, overdue_total decimal(38,2), companies_at_risk bigint, high_debit_companies bigint, dormant_accounts bigint"
    return spark.createDataFrame([(row[0], row[1], Decimal(row[2]), *row[3:]) for row in rows], schema)


def keep_history(spark: SparkSession, history: DataFrame, table: str = TABLE) -> DataFrame:
    """Put the dates of ``history`` into the named table, replacing their rows and keeping all others; returns the table."""
    if spark.catalog.tableExists(table):
        history = spark.table(table).join(history, "as_of", "left_anti").union(history)
    return save_table(history, table)
