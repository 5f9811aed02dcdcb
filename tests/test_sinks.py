"""Tables are replaced in one step and survive a stop at any moment."""

from __future__ import annotations

import pytest

from ledgerlens.sources import sinks


def test_a_stop_before_the_switch_leaves_the_earlier_table(spark, monkeypatch):
    sinks.save_table(spark.range(5), "switched", bucket_by="id", buckets=2)
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "point_table", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            sinks.save_table(spark.range(7), "switched", bucket_by="id", buckets=2)
    assert spark.table("switched").count() == 5
    assert sinks.save_table(spark.range(9), "switched", bucket_by="id", buckets=2).count() == 9
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("switched")] == ["switched"]


def test_readers_of_a_name_see_the_latest_folder(spark):
    _, first = sinks.save_folder(spark.range(3), "laid_out")
    table, second = sinks.save_folder(spark.range(4), "laid_out")
    assert table.count() == spark.table("laid_out").count() == spark.read.parquet(second).count() == 4
    assert spark.read.parquet(first).count() == 3


def test_a_table_with_other_columns_is_replaced(spark):
    sinks.save_table(spark.range(3), "changed")
    assert sinks.save_table(spark.range(2).selectExpr("id", "'x' as name"), "changed").columns == ["id", "name"]
