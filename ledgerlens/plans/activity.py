"""How accounts behave over time: unusual amounts, monthly balances and retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.functions.columns import SUM_TYPE, ntz, parse_time, signed_amount, truncate_time
from ledgerlens.operators.windows import running_sums


def unusual_amounts(txns: DataFrame, days: int = 90, blocks: int | None = None) -> DataFrame:
    """Each transaction's amount against those of its account in the ``days`` before it.

    ``score`` is the distance from ``baseline_mean`` in standard deviations.
    Transactions at the same time are not in each other's baseline.  Without an
    account or a time the baseline is empty.

    A baseline is the difference of two running totals, the one just before the
    transaction and the one just before its time frame, so no window holds an
    account's rows: a busy account's totals spread over many tasks.  Totals of
    cents are exact, which tells equal amounts from nearly equal ones.
    """
    cents = (F.col("amount") * 100).cast("decimal(18,0)")
    figures = ["n", "total", "squares"]
    times = (
        txns.filter(F.col("account_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("account_id", F.col("created_at").alias("asked"))
        .agg(
            F.count("amount").alias("n"),
            F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(38,0)").alias("total"),
            F.coalesce(F.sum(cents * cents), F.lit(0)).cast("decimal(38,0)").alias("squares"),
        )
    )
    # The frame's start stands before the transactions of that very time, which still count.
    start = F.col("asked") - F.make_dt_interval(F.lit(days))
    nothing = [F.lit(0).cast(times.schema[name].dataType).alias(name) for name in figures]
    events = times.select("account_id", "asked", F.col("asked").alias("at"), F.lit(1).alias("own"), *figures).union(
        times.select("account_id", "asked", start, F.lit(0), *nothing)
    )
    totals = running_sums(events, "account_id", [F.col("at"), F.col("own")], figures, blocks)
    before = lambda name: F.sum(F.when(F.col("own") == 1, F.col(f"cum_{name}") - F.col(name)).otherwise(-F.col(f"cum_{name}")))
    baseline = totals.groupBy("account_id", F.col("asked").alias("created_at")).agg(*[before(name).alias(name) for name in figures])

    n, total = F.col("n").cast("double"), F.col("total").cast("double")
    count = F.col("n").cast("decimal(20,0)")
    exact = F.try_subtract(F.try_multiply("squares", count), F.try_multiply("total", "total")).cast("double")
    # Beyond 38 digits the difference is taken in floating point.
    spread = F.coalesce(exact, F.col("squares").cast("double") * n - total * total)
    away = F.try_subtract(cents * count, F.col("total")).cast("double") / n
    return txns.join(baseline, ["account_id", "created_at"], "left").select(
        "id",
        "account_id",
        "created_at",
        "amount",
        F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("baseline_count"),
        F.when(n > 0, total / (n * 100)).alias("baseline_mean"),
        F.when((n > 1) & (spread > 0), away / F.sqrt(spread / (n * (n - 1)))).alias("score"),
    )


def _last_month(as_of: str | _dt.datetime) -> Column:
    """The first day of the last month that begins before ``as_of``."""
    return F.lit((parse_time(as_of) - _dt.timedelta(microseconds=1)).date().replace(day=1))


def _months(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.make_ym_interval(F.lit(0), F.lit(1)))


def _dated(txns: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Transactions of an account before ``as_of``, with the first day of their month."""
    month = truncate_time("month", "created_at").cast("date")
    return txns.filter(F.col("account_id").isNotNull() & (F.col("created_at") < ntz(as_of))).withColumn("month", month)


def monthly_balances(txns: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Opening, closing, lowest and average day-end balance of each account and month up to ``as_of``.

    Months without transactions are filled in from the one before.  The average
    weighs each day's net amount with the days left in its month, so there is
    no row per calendar day.
    """
    day, days = F.dayofmonth("day"), F.dayofmonth(F.last_day("month"))
    daily = (
        _dated(txns, as_of)
        .groupBy("account_id", "month", F.to_date("created_at").alias("day"))
        .agg(F.coalesce(F.sum(signed_amount()), F.lit(0)).cast("decimal(34,2)").alias("net"))
        .withColumn("so_far", F.sum("net").over(W.partitionBy("account_id", "month").orderBy("day")))
    )
    active = daily.groupBy("account_id", "month").agg(
        F.sum("net").alias("net"),
        # A month that starts without transactions has its opening as a day-end balance too.
        F.least(F.min("so_far"), F.when(F.min(day) > 1, 0)).alias("lowest"),
        F.sum(F.col("net") * (days - day + 1)).alias("weighted"),
    )
    by_month = W.partitionBy("account_id").orderBy("month")
    opening = F.coalesce(F.sum("net").over(by_month.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), _last_month(as_of))
    filled = active.select("*", opening.alias("opening"), until.alias("until")).select(
        "*", F.explode(_months(F.col("month"), F.col("until"))).alias("each")
    )
    own, closing = F.col("each") == F.col("month"), F.col("opening") + F.col("net")
    average = F.col("opening") + (F.col("weighted") / days).cast("decimal(38,8)")
    return filled.select(
        "account_id",
        F.col("each").cast("timestamp_ntz").alias("month"),
        F.when(own, F.col("opening")).otherwise(closing).cast(SUM_TYPE).alias("opening"),
        closing.cast(SUM_TYPE).alias("closing"),
        F.when(own, F.col("opening") + F.col("lowest")).otherwise(closing).cast(SUM_TYPE).alias("lowest"),
        F.when(own, F.round(average, 2)).otherwise(closing).cast(SUM_TYPE).alias("average"),
    )


def account_retention(txns: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """By month of first transaction, the share of accounts active in each month since, idle months included."""
    active = _dated(txns, as_of).select("account_id", "month").distinct()
    cohort = F.min("month").over(W.partitionBy("account_id"))
    counts = active.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.filter(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("cohort_size"))
    grid = sizes.select("*", F.posexplode(_months(F.col("cohort"), _last_month(as_of))).alias("months_later", "month"))
    active_accounts = F.coalesce("active", F.lit(0))
    share = (active_accounts * 100).cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)")
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.col("cohort").cast("timestamp_ntz").alias("cohort"),
        "months_later",
        "cohort_size",
        active_accounts.alias("active_accounts"),
        F.round(share, 2).cast("decimal(5,2)").alias("retention_pct"),
    )
