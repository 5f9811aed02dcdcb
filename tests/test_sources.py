"""Readers apply the declared schemas; the stream reader accepts a single file or a folder."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from ledgerlens.sources.tables import LEDGER_SCHEMAS, read_stream, read_table
from tests.conftest import data_dir


def test_tables_read_with_declared_types(spark):
    for name, schema in LEDGER_SCHEMAS.items():
        df = read_table(spark, data_dir("sf0.001"), name)
        assert df.schema == schema
        assert df.count() > 0


def test_stream_reader_takes_a_file_or_a_folder(spark):
    single = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "txns.parquet"))
    table = pq.read_table(os.path.join(single, "txns.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "txns.parquet", "a.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "txns.parquet", "b.parquet"))
    for location in (single, folder):
        stream = read_stream(spark, location, "txns", max_files_per_trigger=1)
        assert stream.isStreaming and stream.schema == LEDGER_SCHEMAS["txns"]
        name = f"rows_{abs(hash(location))}"
        query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == table.num_rows
