"""Writing results as tables.

Each write goes to a folder made fresh for the run, and the catalog table is
then pointed at it in one step.  A stop at any moment leaves the earlier table
readable, a rerun replaces it with one complete copy, and no earlier output is
deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlens.session import fresh_folder


def _layout(spark: SparkSession, name: str) -> list[tuple]:
    """Columns of a table with their types and whether it is bucketed by them."""
    return [(column.name, column.dataType, column.isBucket) for column in spark.catalog.listColumns(name)]


def point_table(spark: SparkSession, name: str, staged: str, path: str) -> None:
    """Make ``name`` read the folder of the table ``staged``, whose entry in the catalog goes."""
    if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, staged):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        spark.sql(f"DROP TABLE `{staged}`")
        return
    # A table with other columns can't be switched, only replaced.
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"ALTER TABLE `{staged}` RENAME TO `{name}`")


def _write(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None) -> str:
    """Write ``df`` to a fresh folder, make table ``name`` read it and return the folder."""
    spark = df.sparkSession
    path, staged = fresh_folder(spark, "tables", name), f"{name}__staged"
    # What a stopped run has left; the entry names a folder of its own, which stays.
    spark.sql(f"DROP TABLE IF EXISTS `{staged}`")
    writer = df.write.format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets or 64, bucket_by)
    writer.saveAsTable(staged)
    point_table(spark, name, staged, path)
    return path


def save_table(
    df: DataFrame,
    name: str,
    bucket_by: str | None = None,
    buckets: int | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write ``df`` as catalog table ``name`` (Parquet) and return the table as read back.

    With ``bucket_by``, rows are hashed into ``buckets`` files per task by that
    column so equality lookups and joins on it read one bucket.  ``order``
    re-applies a report's row order to the returned DataFrame.
    """
    _write(df, name, bucket_by, buckets)
    table = df.sparkSession.table(name)
    return table.orderBy(*order) if order else table


def save_folder(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``save_table``, also returning the folder, for readers that go by path."""
    path = _write(df, name)
    return df.sparkSession.table(name), path
