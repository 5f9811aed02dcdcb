"""Table layouts that serve account lookups and metadata searches.

Spark has no secondary indexes; the same access paths come from how the
data is written:

* bucketing by account hashes rows into a fixed number of buckets, so an
  equality filter reads one bucket and joins on the key skip the shuffle;
* range clustering by account with the newest rows first lets Parquet
  min/max statistics skip files and row groups for one account's history;
* a filtered copy holds only the rows a frequent lookup needs;
* an inverted table of JSON leaves turns containment searches into a
  semi-join on candidate ids followed by an exact recheck.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import json as js
from ledgerlens.operators.windows import default_blocks
from ledgerlens.session import enable_json_last_key_wins, ensure_checkpoint_dir
from ledgerlens.sources.sinks import save_folder, save_table

LEVELS_AT_ONCE = 3


def group_by_bucket(df: DataFrame, key: str, buckets: int, tasks: int | None = None) -> DataFrame:
    """Arrange rows so each task holds (mostly) one bucket of ``key``, a large bucket spread over several.

    Rows are range-partitioned on (bucket id, row id): a task then writes one
    or a few bucket files instead of one per bucket, and a bucket is cut into
    as many tasks as its size asks for.  ``tasks`` defaults to the data's size
    in blocks, and is at least the number of buckets.
    """
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    tagged = df.withColumn("_bucket", bucket).withColumn("_row", F.monotonically_increasing_id())
    parts = max(tasks or default_blocks(df.sparkSession, df), buckets)
    return tagged.repartitionByRange(parts, "_bucket", "_row").drop("_bucket", "_row")


def bucket_by_key(df: DataFrame, table: str, key: str = "account_id", buckets: int = 64) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key``; return the table as read back."""
    return save_table(group_by_bucket(df, key, buckets), table, bucket_by=key, buckets=buckets)


def bucketed_lookup(spark, table: str, key: str, value) -> DataFrame:
    """Rows of a bucketed table with ``key`` equal to ``value``, reading only that value's bucket.

    Spark prunes buckets for a plain filter only when it does not choose
    automatically whether to scan by bucket, so that choice is turned off
    for the session.
    """
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return spark.table(table).filter(F.col(key) == F.lit(value))


def cluster_by_key_and_time(
    df: DataFrame, name: str, key: str = "account_id", time: str = "created_at", files: int | None = None
) -> tuple[DataFrame, str]:
    """Write ``df`` range-partitioned by ``key`` and sorted by key, then newest first, in each file.

    One key's rows occupy a contiguous key range across files.  The ranges
    are cut on (key, time, row id), so a key holding a large share of the
    rows, even as identical copies, is spread over several files instead of
    one.  Returns the folder read back and its path.
    """
    n = files or default_blocks(df.sparkSession, df)
    order = [F.col(key).asc_nulls_first(), F.col(time).desc_nulls_first(), F.col("_tie")]
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    laid_out = tagged.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_tie")
    return save_folder(laid_out, name)


def filtered_subset(
    df: DataFrame, table: str, predicate: Column, key: str = "account_id", buckets: int = 64
) -> DataFrame:
    """Write only the rows meeting ``predicate``, bucketed by ``key``; return the table read back."""
    subset = group_by_bucket(df.filter(predicate), key, buckets)
    return save_table(subset, table, bucket_by=key, buckets=buckets)


def _expand_one_level(level: DataFrame) -> DataFrame:
    """Objects and arrays become their children; scalars and what is empty stay as they are."""
    child = level.sparkSession.tvf.variant_explode_outer(F.col("_v").outer())
    path = F.when(F.col("path") == "", F.col("key")).otherwise(F.concat_ws(".", "path", "key"))
    return level.lateralJoin(child).select(
        "id", F.when(F.col("key").isNull(), F.col("path")).otherwise(path).alias("path"), F.coalesce("value", "_v").alias("_v")
    )


def json_leaves(df: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """Distinct (id, path, value) leaves of JSON text, array positions omitted.

    The documents are expanded ``LEVELS_AT_ONCE`` nesting levels per round, so
    most take one round.  A round's rows are checkpointed; scalars among them
    are leaves, and the next round expands what is still nested.
    """
    spark = df.sparkSession
    enable_json_last_key_wins(spark)
    ensure_checkpoint_dir(spark)
    level = df.select(F.col(id_col).alias("id"), F.lit("").alias("path"), js.parse(json_col).alias("_v")).filter(F.col("_v").isNotNull())
    leaves = []
    while True:
        for _ in range(LEVELS_AT_ONCE):
            level = _expand_one_level(level)
        level = level.withColumn("value", js.compact_leaf("_v"))
        nested = F.substring("value", 1, 1).isin("{", "[") & (F.length("value") > 2)
        level = level.withColumn("_v", F.when(nested, F.col("_v"))).checkpoint(eager=True)
        leaves.append(level.filter(F.col("_v").isNull() & ~F.col("value").isin("{}", "[]")).select("id", "path", "value"))
        level = level.filter(F.col("_v").isNotNull()).select("id", "path", "_v")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, leaves).distinct()


def json_postings(df: DataFrame, table: str, id_col: str = "id", json_col: str = "metadata") -> DataFrame:
    """Write the inverted table of JSON leaves as a table; return it read back."""
    return save_table(json_leaves(df, id_col, json_col), table)


def contains_via_postings(
    df: DataFrame, postings: DataFrame, json_col: str, pattern: Any, id_col: str = "id"
) -> DataFrame:
    """Rows of ``df`` whose JSON contains ``pattern``, narrowed through the postings table.

    Ids holding every leaf of the pattern are candidates (a semi-join); the
    exact predicate then rechecks them, since postings drop array positions.
    A pattern without leaves falls back to a full scan.
    """
    enable_json_last_key_wins(df.sparkSession)
    predicate = js.document_contains(json_col, pattern)
    leaves = sorted(set(js.pattern_leaves(pattern)))
    if not leaves:
        return df.filter(predicate)
    wanted = postings.sparkSession.createDataFrame(leaves, "path string, leaf string")
    wanted = wanted.withColumn("value", js.compact_leaf(F.parse_json("leaf")))
    candidates = (
        postings.join(F.broadcast(wanted), ["path", "value"])
        .groupBy("id")
        .agg(F.countDistinct("path", "leaf").alias("_hits"))
        .filter(F.col("_hits") == len(leaves))
        .select(F.col("id").alias("_cid"))
    )
    return df.join(candidates, df[id_col] == candidates["_cid"], "left_semi").filter(predicate)
