"""Column expressions shared by the ledger queries.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SUM_TYPE = DecimalType(38, 2)

# Transaction types and statuses as the ledger writes them.
CREDIT = "credit"
DEBIT = "debit"
ACTIVE = "active"
PENDING = "pending"

TRUNCATE_UNITS = ("hour", "day", "month", "year")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A filter would otherwise work it out again at each use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


# ---------------------------------------------------------------- money


def signed_amount(
    amount: str | Column = "amount", type_: str | Column = "type", credit: str = CREDIT
) -> Column:
    """Amount when the type is exactly ``credit``, minus the amount otherwise (a null type too)."""
    return F.when(col(type_) == credit, col(amount)).otherwise(-col(amount))


def amount_if(type_value: str, amount: str | Column = "amount", type_: str | Column = "type") -> Column:
    """Amount on rows of one exact type, null elsewhere (the SQL ``FILTER`` form)."""
    return F.when(col(type_) == type_value, col(amount))


def amount_if_else_zero(
    type_value: str, amount: str | Column = "amount", type_: str | Column = "type"
) -> Column:
    """Amount on rows of one exact type, 0 elsewhere (the manual-pivot form)."""
    return F.when(col(type_) == type_value, col(amount)).otherwise(F.lit(0))


def money_sum(c: str | Column) -> Column:
    """Sum of a money expression as ``decimal(38,2)``; null when every input is null."""
    return F.sum(col(c)).cast(SUM_TYPE)


def money_sum_or_zero(c: str | Column) -> Column:
    """Sum of a money expression as ``decimal(38,2)``, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(SUM_TYPE)


def percent_change(current: str | Column, previous: str | Column, places: int = 2) -> Column:
    """Percent change rounded half away from zero; null when the base is null or 0.

    The exact fraction is rounded once, by dividing whole cents.
    """
    cents = lambda amount: F.abs(amount * 100).cast("decimal(26,0)")
    base, change = F.nullif(col(previous), F.lit(0)), col(current) - col(previous)
    steps = F.call_function("div", cents(change) * (2 * 10 ** (places + 2)) + cents(base), cents(base) * 2)
    return (steps * F.when((change < 0) != (base < 0), -1).otherwise(1) / F.lit(10**places).cast("decimal(10,0)")).cast(SUM_TYPE)


def safe_divide(numerator: str | Column, divisor: str | Column) -> Column:
    """``numerator / divisor`` as a double, null when the divisor is 0 or null."""
    return col(numerator).cast("double") / F.nullif(col(divisor), F.lit(0)).cast("double")


# ---------------------------------------------------------------- time


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-free timestamp literal; folded to a constant and pushed to scans."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def parse_time(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def minus_months(value: _dt.datetime, months: int) -> _dt.datetime:
    """Calendar arithmetic that clamps a month-end day to the shorter month's end."""
    total = value.year * 12 + (value.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def lookback(as_of: str | _dt.datetime, amount: int, unit: str) -> _dt.datetime:
    """``as_of`` minus a number of days, months or years."""
    start = parse_time(as_of)
    if unit in ("day", "days"):
        return start - _dt.timedelta(days=amount)
    if unit in ("month", "months"):
        return minus_months(start, amount)
    if unit in ("year", "years"):
        return minus_months(start, 12 * amount)
    raise ValueError(f"unknown look-back unit: {unit!r}")


def truncate_time(unit: str, ts: str | Column) -> Column:
    """Truncate a zone-free timestamp to the start of its hour, day, month or year.

    The result stays ``timestamp_ntz``; no session time zone is involved.
    """
    c = col(ts)
    day = F.to_date(c)
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    if unit == "year":
        return F.trunc(day, "year").cast("timestamp_ntz")
    raise ValueError(f"unit must be one of {TRUNCATE_UNITS}, got {unit!r}")


def weekday_sunday_zero(ts: str | Column) -> Column:
    """Day of the week with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(col(ts)) - 1


# ---------------------------------------------------------------- text and casts


def trim_spaces(s: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.btrim(col(s), F.lit(" "))


def concat_skip_nulls(*parts: str | Column) -> Column:
    """Concatenate, treating a null part as empty text."""
    return F.concat(*[F.coalesce(col(p), F.lit("")) for p in parts])


def concat_strict(*parts: str | Column) -> Column:
    """Concatenate, yielding null when any part is null."""
    return F.concat(*[col(p) for p in parts])


def text_to_bigint(s: str | Column) -> Column:
    """Integer reading of text: an optional sign and decimal digits once spaces are trimmed.

    Anything else, or a value outside the 64-bit range, gives null instead of
    failing the job.
    """
    trimmed = trim_spaces(s)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def decimal_text(c: str | Column, places: int = 2) -> Column:
    """Plain decimal notation with a fixed number of places and a leading '-' when negative."""
    return col(c).cast(DecimalType(38, places)).cast("string")
