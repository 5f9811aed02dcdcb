"""Publishing delivered ledger tables by name, with a check of the links between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import save_table

#: Linking table, its column, and the table whose ``id`` it points at.
LINKS = [
    ("accounts", "company_id", "companies"),
    ("accounts", "user_id", "users"),
    ("customers", "id", "accounts"),
    ("invoices", "user_id", "users"),
    ("payments", "invoice_id", "invoices"),
    ("txns", "account_id", "accounts"),
    ("txns", "customer_id", "customers"),
    ("categories", "parent_id", "categories"),
]


def publish(tables: dict[str, DataFrame], prefix: str = "ledger_") -> dict[str, DataFrame]:
    """Write each table as it is under ``prefix`` and its name; returns the published tables."""
    return {name: save_table(table, prefix + name) for name, table in tables.items()}


def check_links(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """A count of each link's null and broken values, and every row with a broken one.

    Values are counted before they meet the ids they point at, so a value that
    very many rows share is one row of the join.  Rows for review have ``link``,
    ``value``, and the whole row as JSON in ``row``.
    """
    counts, reviews = [], []
    for name, column, target in LINKS:
        link = F.lit(f"{name}.{column}").alias("link")
        values = tables[name].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        ids = tables[target].select(F.col("id").alias("value")).distinct().withColumn("found", F.lit(True))
        met = values.join(ids, "value", "left")
        broken = F.col("value").isNotNull() & F.col("found").isNull()
        total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
        counts.append(
            met.agg(
                total("n").alias("rows"),
                total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_links"),
                total(F.when(broken, F.col("n"))).alias("broken_links"),
                F.count_if(broken).alias("missing_ids"),
            ).select(link, F.lit(target).alias("target"), "rows", "null_links", "broken_links", "missing_ids")
        )
        rows = tables[name].select(link, F.col(column).alias("value"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        reviews.append(rows.filter(F.col("value").isNotNull()).join(ids, "value", "left_anti").select("link", "value", "row"))
    return reduce(DataFrame.union, counts), reduce(DataFrame.union, reviews)
