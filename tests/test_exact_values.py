"""Values at which rounding, casts, paths and JSON text are easily read wrongly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.functions import json as J
from ledgerlens.functions.columns import percent_change, text_to_bigint
from ledgerlens.plans.ledger import invoice_aging_buckets
from ledgerlens.sources.tables import read_stream


def test_percent_change_rounds_the_exact_fraction_once(spark):
    rows = [("20000999.99", "20000000.00", "0.00"), ("3.00", "2.00", "50.00"), ("-1.00", "8.00", "-112.50"),
            ("1.00", "-3.00", "-133.33"), ("200.01", "200.00", "0.01"), ("1.00", "0.00", None)]
    df = spark.createDataFrame(rows, "a string, b string, want string")
    df = df.select(F.col("a").cast("decimal(38,2)").alias("a"), F.col("b").cast("decimal(38,2)").alias("b"), "want")
    for row in df.select(percent_change("a", "b").alias("got"), "want").collect():
        assert row["got"] == (None if row["want"] is None else Decimal(row["want"])), row


def test_integer_text_ends_with_its_digits(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" +7 ",), ("1x",)], "s string")
    assert [r[0] for r in df.select(text_to_bigint("s")).collect()] == [12, None, 7, None]


def test_age_counts_whole_days(spark):
    as_of = dt.datetime(2026, 4, 1)
    made = as_of - dt.timedelta(days=30, hours=1)
    schema = "id string, user_id string, amount decimal(18,2), status string, created_at timestamp_ntz"
    df = spark.createDataFrame([("a", "u", Decimal("1.00"), "pending", made)], schema)
    assert [r["age_band"] for r in invoice_aging_buckets(df, as_of).collect()] == ["0-30"]


def test_json_text_behind_a_document_is_an_error(spark):
    docs = ['{"a":1}', '{"a":1} trailing', '{"a":1},2', "1],[2", "", None]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    assert [r[0] for r in df.select(J.parse("d").isNotNull()).collect()] == [True, False, False, False, False, False]


def test_json_keys_with_accents_and_quotes(spark):
    df = spark.createDataFrame([('{"ni\u00f1o":1,"it\'s":2,"a\\"b":3}',)], "d string")
    for pattern in ({"ni\u00f1o": 1}, {"it's": 2}, {'a"b': 3}):
        assert df.select(J.contains(J.parse("d"), pattern)).first()[0], pattern


def test_a_stream_reads_files_of_any_age(spark, tmp_path):
    import os

    folder = tmp_path / "customers.parquet"
    folder.mkdir()

    def add(name, days_old):
        path = folder / name
        pq.write_table(pa.table({"id": [name], "name": ["n"], "category": ["smb"]}), path)
        when = dt.datetime.now().timestamp() - 86400 * days_old
        os.utime(path, (when, when))

    def run():
        stream = read_stream(spark, str(tmp_path), "customers").writeStream.format("parquet").trigger(availableNow=True)
        stream.option("checkpointLocation", str(tmp_path / "log")).start(str(tmp_path / "out")).awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    add("a.parquet", 0)
    assert run() == 1
    add("b.parquet", 30)
    assert run() == 2
