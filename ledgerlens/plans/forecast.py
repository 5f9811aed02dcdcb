"""Forecasts learned from the ledger's own past."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.functions.columns import SUM_TYPE, ntz


def payment_forecast(invoices: DataFrame, payments: DataFrame, as_of: str | _dt.datetime, days: int = 30) -> DataFrame:
    """For each invoice open at ``as_of``, what is outstanding and the chance that it is paid within ``days``.

    A life table gives, for every age in days, the share of the invoices still
    open at that age that were fully paid on that day; invoices that are open
    now count up to their present age.  The chance is that of being paid at one
    of the next ``days`` ages.  Nothing created at or after ``as_of`` is used,
    and neither is an invoice's stored status, which is today's.

    The life table has one row per day of age, however many invoices there are.
    """
    known = payments.filter((F.col("created_at") < ntz(as_of)) & F.col("amount").isNotNull() & F.col("invoice_id").isNotNull())
    so_far = F.sum("amount").over(W.partitionBy("invoice_id").orderBy("created_at"))
    sums = known.select("invoice_id", "amount", F.col("created_at").alias("paid_at"), so_far.alias("so_far"))
    sent = invoices.filter((F.col("created_at") < ntz(as_of)) & (F.col("amount") > 0)).select(
        F.col("id").alias("invoice_id"), F.col("amount").alias("due"), "created_at"
    )
    until = lambda end: F.greatest(F.timestamp_diff("DAY", F.col("created_at"), end), F.lit(0))
    state = (
        sent.join(sums, "invoice_id", "left")
        .groupBy("invoice_id", "due", "created_at")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("paid"),
            F.min(F.when(F.col("so_far") >= F.col("due"), F.col("paid_at"))).alias("settled_at"),
        )
        .select(
            "invoice_id",
            (F.col("due") - F.col("paid")).cast(SUM_TYPE).alias("outstanding"),
            F.col("settled_at").isNotNull().alias("settled"),
            until(F.coalesce("settled_at", ntz(as_of))).alias("age"),
            until(ntz(as_of)).alias("age_now"),
        )
    )
    ages = state.groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.count_if("settled").alias("settled"))
    # Ages that only open invoices have now must be in the table too.
    ages = ages.union(state.select("age_now", F.lit(0), F.lit(0)).distinct()).groupBy("age").agg(F.sum("n").alias("n"), F.sum("settled").alias("settled"))
    later = W.orderBy("age").rangeBetween(0, W.unboundedFollowing)
    # One more invoice that is never paid keeps every share below 1.
    stays = F.log(1 - F.col("settled") / (F.sum("n").over(later) + 1))
    chances = ages.select("age", stays.alias("stays")).select(
        F.col("age").alias("age_now"), (1 - F.exp(F.sum("stays").over(W.orderBy("age").rangeBetween(0, days - 1)))).alias("probability")
    )
    return state.filter(F.col("outstanding") > 0).join(F.broadcast(chances), "age_now").select("invoice_id", "outstanding", "probability")
