"""Column helpers: calendar arithmetic, zone-free truncation, weekday, text and casts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import columns as C


def test_lookback_clamps_to_month_end():
    assert C.lookback("2026-03-31 10:00:00", 1, "months") == dt.datetime(2026, 2, 28, 10)
    assert C.lookback("2024-02-29 00:00:00", 1, "years") == dt.datetime(2023, 2, 28)
    assert C.lookback("2026-04-01 00:00:00", 30, "days") == dt.datetime(2026, 3, 2)
    assert C.lookback("2026-01-15 00:00:00", 1, "months") == dt.datetime(2025, 12, 15)


def test_truncation_ignores_the_session_time_zone(spark):
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 15, 123456),), (dt.datetime(2026, 12, 31, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(*[C.truncate_time(u, "ts").alias(u) for u in C.TRUNCATE_UNITS]).collect()
            assert [tuple(r) for r in got] == [
                (dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 1), dt.datetime(2024, 1, 1)),
                (dt.datetime(2026, 12, 31, 23), dt.datetime(2026, 12, 31), dt.datetime(2026, 12, 1), dt.datetime(2026, 1, 1)),
                (None, None, None, None),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_weekday_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1 + i),) for i in range(7)], "ts timestamp_ntz")
    # 2026-03-01 is a Sunday.
    assert [r[0] for r in df.select(C.weekday_sunday_zero("ts")).collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_text_and_casts(spark):
    values = [" 12 ", "+5", "-0", "12a", "99999999999999999999", "1 2", "\t7", "", None, "0012"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(C.text_to_bigint("s")).collect()] == [12, 5, 0, None, None, None, None, None, None, 12]
    trimmed = [r[0] for r in df.select(C.trim_spaces("s")).collect()]
    assert trimmed[0] == "12" and trimmed[6] == "\t7"
    money = spark.createDataFrame([(Decimal("-10.00"),), (Decimal("0.00"),), (Decimal("1234567.5"),), (None,)], "m decimal(18,2)")
    assert [r[0] for r in money.select(C.decimal_text("m")).collect()] == ["-10.00", "0.00", "1234567.50", None]


def test_signed_amount_and_sums(spark):
    rows = [("credit", Decimal("10.00")), ("debit", Decimal("3.00")), (None, Decimal("1.00")), ("Credit", Decimal("2.00")),
            ("credit", None)]
    df = spark.createDataFrame(rows, "type string, amount decimal(18,2)")
    out = df.agg(
        C.money_sum(C.signed_amount()).alias("signed"), C.money_sum(C.amount_if("debit")).alias("debits"),
        C.money_sum_or_zero(C.amount_if("fee")).alias("fees"),
    ).first()
    assert out["signed"] == Decimal("4.00") and out["debits"] == Decimal("3.00") and out["fees"] == Decimal("0.00")


def test_percent_change_rounds_half_away_from_zero(spark):
    rows = [(Decimal("720.00"), Decimal("1207.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("8.00")),
            (Decimal("100.005"), Decimal("100.00")), (Decimal("5.00"), None)]
    df = spark.createDataFrame(rows, "cur decimal(18,3), prev decimal(18,2)")
    got = [r[0] for r in df.select(C.percent_change("cur", "prev")).collect()]
    assert got == [Decimal("-40.35"), None, Decimal("-100.00"), Decimal("0.01"), None]
