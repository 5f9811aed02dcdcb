"""Streaming upkeep equals the batch result, in several batches and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlens.statements import query_statements
from ledgerlens.streaming import ledger_streams
from tests.compare import assert_same_bag
from tests.conftest import data_dir

JOBS = {
    "stream_account_balances": lambda spark, loc: ledger_streams.account_balances(spark, loc, max_files_per_trigger=1),
    "stream_latest_transaction": lambda spark, loc: ledger_streams.latest_per_account(
        spark, loc, max_files_per_trigger=1
    ),
    "stream_daily_totals": lambda spark, loc: ledger_streams.daily_totals(spark, loc, max_files_per_trigger=1),
    "stream_duplicate_alerts": lambda spark, loc: ledger_streams.duplicate_alerts(
        spark, loc, max_files_per_trigger=1
    ),
}


def _split_txns(target: str, parts: int) -> pa.Table:
    """Copy the sf0.01 transactions into ``parts`` files, in arrival order."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "txns.parquet"))
    folder = os.path.join(target, "txns.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return table


@pytest.mark.parametrize("snapshot_every", [1000, 2])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_equals_batch_and_survives_restart(spark, name, snapshot_every, monkeypatch):
    monkeypatch.setattr(ledger_streams, "SNAPSHOT_EVERY", snapshot_every)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = _split_txns(location, 4)
    sql = query_statements()[name]
    assert_same_bag(JOBS[name](spark, location), location, sql)

    # A restart with one more file: the earlier batches are not read again,
    # and the new rows (a redelivery of the first 500, then a late copy of the
    # hot account's rows) count exactly once.
    extra = table.slice(0, 500)
    pq.write_table(extra, os.path.join(location, "txns.parquet", "part-100.parquet"))
    assert_same_bag(JOBS[name](spark, location), location, sql)
    counts = pc.value_counts(table.column("account_id").drop_null()).to_pylist()
    hot = max(counts, key=lambda c: c["counts"])["values"]
    late = table.filter(pc.equal(table.column("account_id"), hot))
    pq.write_table(late, os.path.join(location, "txns.parquet", "part-101.parquet"))
    assert_same_bag(JOBS[name](spark, location), location, sql)


def _add_file(location: str, name: str, part: int, rows: pa.Table) -> None:
    folder = os.path.join(location, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows, os.path.join(folder, f"part-{part:03d}.parquet"))


def test_an_alert_is_written_by_the_batch_that_reaches_the_count(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pq.read_schema(os.path.join(data_dir("sf0.01"), "txns.parquet"))
    row = {"account_id": "a", "amount": Decimal("5.00"), "created_at": dt.datetime(2025, 1, 1, 9)}
    alerts = []
    for part, rows in enumerate([[row], [row, {**row, "amount": Decimal("6.00")}], [{**row, "account_id": "b"}], [row]]):
        _add_file(location, "txns", part, pa.Table.from_pylist(rows, schema))
        ledger_streams.duplicate_alerts(spark, location)
        home = ledger_streams.stream_home(spark, "duplicate_alerts_2", f"{location}/txns.parquet")
        written = spark.read.schema("account_id string, repetitions long, _batch long").parquet(f"{home}/changes")
        alerts.append(sorted(tuple(r) for r in written.collect()))
    assert alerts == [[], [("a", 2, 1)], [("a", 2, 1)], [("a", 2, 1), ("a", 3, 3)]]


@pytest.mark.parametrize("payments_first", [True, False])
def test_settlement_is_the_same_in_any_order_and_after_a_restart(spark, payments_first):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    invoices, payments = (pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet")) for name in ("invoices", "payments"))
    shuffled = payments.take(np.random.default_rng(4).permutation(payments.num_rows))
    half = len(payments) // 2
    first, second = [("payments", shuffled.slice(0, half)), ("invoices", invoices.slice(0, 1000))][:: 1 if payments_first else -1]
    _add_file(location, *(first[0], 0, first[1]))
    _add_file(location, *(second[0], 0, second[1].slice(0, 0)))
    ledger_streams.invoice_settlement(spark, location, max_files_per_trigger=1)
    _add_file(location, *(second[0], 1, second[1]))
    ledger_streams.invoice_settlement(spark, location, max_files_per_trigger=1)
    _add_file(location, "payments", 2, shuffled.slice(half))
    _add_file(location, "invoices", 2, invoices.slice(1000))
    got = ledger_streams.invoice_settlement(spark, location, max_files_per_trigger=1)
    assert_same_bag(got, location, query_statements()["stream_invoice_settlement"])


def test_an_invoice_is_settled_when_its_dated_payments_cover_it(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda n: dt.datetime(2025, 1, n)
    money = pa.decimal128(18, 2)
    invoices = [("covered at once", 10), ("by two at one time", 10), ("undated", 5), ("free, unpaid", 0), ("free, paid", 0), ("no amount", None), ("taken back", 10)]
    payments = [
        ("covered at once", 12, day(3)), ("covered at once", 1, day(1)), ("by two at one time", 4, day(2)), ("by two at one time", 6, day(2)),
        ("undated", 9, None), ("undated", None, day(1)), ("free, paid", 1, day(5)), ("no amount", 1, day(1)), ("no invoice", 1, day(1)), (None, 1, day(1)),
        ("taken back", 10, day(1)), ("taken back", -1, day(1)), ("taken back", 2, day(4)),
    ]
    table = lambda names, types, rows: pa.table([pa.array(list(column), kind) for column, kind in zip(zip(*rows), types)], names=names)
    text, time = pa.string(), pa.timestamp("us")
    _add_file(location, "invoices", 0, table(["id", "user_id", "amount", "status", "created_at"], [text, text, money, text, time], [(i, "u", None if a is None else Decimal(a), "pending", day(1)) for i, a in invoices]))
    _add_file(location, "payments", 0, table(["id", "invoice_id", "amount", "created_at"], [text, text, money, time], [(str(n), i, None if a is None else Decimal(a), t) for n, (i, a, t) in enumerate(payments)]))
    got = {row["invoice_id"]: (row["paid"], row["settled_at"]) for row in ledger_streams.invoice_settlement(spark, location).collect()}
    assert got == {
        "covered at once": (13, day(3)), "by two at one time": (10, day(2)), "undated": (9, None), "free, unpaid": (0, None),
        "free, paid": (1, day(5)), "no amount": (1, None), "taken back": (11, day(4)),
    }
