"""Laid-out tables hold exactly the input rows and serve lookups like a plain scan."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import layout
from ledgerlens.plans import metadata
from ledgerlens.sources.tables import read_table
from tests.compare import normalise
from tests.conftest import data_dir


def _bag(df):
    return normalise(tuple(r) for r in df.collect())


def test_bucketed_lookup_reads_one_bucket(spark):
    location = data_dir("sf0.01")
    txns = read_table(spark, location, "txns")
    table = jobs.layout_by_key(spark, location)
    assert _bag(table) == _bag(txns)
    account = metadata.most_frequent(txns, "account_id")
    lookup = layout.bucketed_lookup(spark, "txns_by_account", "account_id", account)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 64" in plan
    assert _bag(lookup) == _bag(txns.filter(F.col("account_id") == account))


def test_clustered_folder_is_sorted_per_file_and_answers_history(spark):
    location = data_dir("sf0.01")
    txns = read_table(spark, location, "txns")
    table, folder = layout.cluster_by_key_and_time(txns, "txns_by_account_time_test")
    assert _bag(table) == _bag(txns)
    import glob

    files = sorted(glob.glob(f"{folder.removeprefix('file:')}/*.parquet"))
    assert files
    ranges = []
    for path in files:
        rows = pq.read_table(path, columns=["account_id", "created_at"]).to_pylist()
        keys = [(r["account_id"] is not None, r["account_id"] or "") for r in rows]
        assert keys == sorted(keys)
        for a, b in zip(rows, rows[1:]):
            if a["account_id"] == b["account_id"] and a["created_at"] is not None and b["created_at"] is not None:
                assert a["created_at"] >= b["created_at"]
        if rows:
            ranges.append((keys[0], keys[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
    account = metadata.most_frequent(txns, "account_id")
    since = "2026-01-01 00:00:00"
    assert _bag(metadata.account_history(table, account, since)) == _bag(metadata.account_history(txns, account, since))


def test_filtered_subset_holds_only_active_rows(spark):
    location = data_dir("odd")
    txns = read_table(spark, location, "txns")
    table = jobs.layout_filtered_subset(spark, location)
    assert _bag(table) == _bag(txns.filter(F.col("status") == "active"))


def test_history_lookup_pushes_filters_and_handles_absent_account(spark):
    txns = read_table(spark, data_dir("sf0.01"), "txns")
    lookup = metadata.account_history(txns, "no-such-account", "2026-01-01 00:00:00")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(account_id), IsNotNull(created_at), EqualTo(account_id,no-such-account)" in plan
    assert lookup.count() == 0


def test_one_bucket_spreads_over_as_many_tasks_as_asked(spark):
    rows = spark.range(0, 40_000, 1, 8).selectExpr("'hot' AS account_id", "id")
    sizes = layout.group_by_bucket(rows, "account_id", 1, tasks=50).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 40 and sum(r["count"] for r in sizes) == 40_000
