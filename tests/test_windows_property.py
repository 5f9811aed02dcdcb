"""Block-based window operators equal Spark's own window functions, with blocks small enough
that ties, hot keys and empty blocks all cross block borders."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.operators.windows import (
    global_lag,
    global_lead,
    global_moving_mean,
    ntile_from_index,
    running_sums,
    segment_ends,
    value_ranks,
)


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None, f"k{rng.randint(0, 40)}"])
        value = None if rng.random() < 0.1 else Decimal(rng.choice([0, 5, 5, 10, rng.randint(1, 50)])).quantize(Decimal("0.01"))
        rows.append((f"r{i:04d}", key, rng.choice([None, 1, 2, 2, 3, rng.randint(4, 30)]), value))
    return spark.createDataFrame(rows, "id string, key string, t int, v decimal(18,2)")


def order():
    return [F.col("t").asc_nulls_last(), F.col("id").asc()]


def _as_map(df, col):
    return {r["id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("blocks", [1, 3, 17])
def test_neighbours_and_moving_mean(spark, data, blocks):
    w = W.orderBy(*order())
    native = data.select(
        "id", F.lag("v", 1, 0).over(w).alias("lag"), F.lead("v").over(w).alias("lead"),
        F.avg("v").over(w.rowsBetween(-2, 0)).cast("double").alias("mean"),
    )
    expected_lag, expected_lead, expected_mean = (_as_map(native, c) for c in ("lag", "lead", "mean"))
    assert _as_map(global_lag(data, order(), "v", default=F.lit(0), out="lag", blocks=blocks), "lag") == expected_lag
    assert _as_map(global_lead(data, order(), "v", out="lead", blocks=blocks), "lead") == expected_lead
    got_mean = _as_map(global_moving_mean(data, order(), "v", preceding=2, out="mean", blocks=blocks), "mean")
    assert got_mean.keys() == expected_mean.keys()
    for k, v in expected_mean.items():
        # Spark's own average of decimals keeps 6 decimal places.
        assert (v is None and got_mean[k] is None) or abs(v - got_mean[k]) <= 5e-7


@pytest.mark.parametrize("blocks", [1, 4, 23])
def test_ranks_and_buckets(spark, data, blocks):
    totals = data.groupBy("key").agg(F.sum("v").alias("total"))
    for descending in (True, False):
        order = F.col("total").desc_nulls_first() if descending else F.col("total").asc_nulls_last()
        w = W.orderBy(order, F.col("key").asc_nulls_last())
        native = totals.select(
            "key", F.rank().over(W.orderBy(order)).alias("rank"), F.dense_rank().over(W.orderBy(order)).alias("dense"),
            F.ntile(7).over(w).alias("tile"),
        ).collect()
        ranked, n = value_ranks(totals, "total", descending, tiebreak=[F.col("key").asc_nulls_last()], blocks=blocks)
        got = {r["key"]: (r["_rank"], r["_dense_rank"]) for r in ranked.collect()}
        assert got == {r["key"]: (r["rank"], r["dense"]) for r in native}
        tiles = {r["key"]: r["tile"] for r in ranked.select("key", ntile_from_index("_g", n, 7).alias("tile")).collect()}
        assert tiles == {r["key"]: r["tile"] for r in native}


@pytest.mark.parametrize("blocks", [1, 5, 29])
def test_running_sums_per_key(spark, data, blocks):
    w = W.partitionBy("key").orderBy(*order()).rowsBetween(W.unboundedPreceding, W.currentRow)
    native = data.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    with_one = data.withColumn("one", F.lit(1))
    got = running_sums(with_one, "key", order(), ["v", "one"], blocks=blocks)
    assert {r["id"]: (r["cum_v"], r["cum_one"]) for r in got.collect()} == {r["id"]: (r["s"], r["n"]) for r in native.collect()}


@pytest.mark.parametrize("blocks", [1, 6, 31])
def test_segment_ends_per_key(spark, data, blocks):
    w = W.partitionBy("key").orderBy(*order(), F.col("v").asc_nulls_first())
    whole = w.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    native = data.select("id", F.first("v").over(whole).alias("f"), F.last("v").over(whole).alias("l"))
    tied_order = [*order(), F.col("v").asc_nulls_first()]
    got = segment_ends(data, "key", tied_order, "v", first="f", last="l", blocks=blocks)
    assert {r["id"]: (r["f"], r["l"]) for r in got.collect()} == {r["id"]: (r["f"], r["l"]) for r in native.collect()}
