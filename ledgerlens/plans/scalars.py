"""Row-wise projections: dates, nulls, text and casts, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    concat_skip_nulls,
    concat_strict,
    decimal_text,
    safe_divide,
    text_to_bigint,
    trim_spaces,
    truncate_time,
    weekday_sunday_zero,
)


def truncated_times(txns: DataFrame) -> DataFrame:
    """Each transaction time truncated to its hour, day, month and year (zone-free)."""
    return txns.select(
        "id", "created_at", *[truncate_time(u, "created_at").alias(u) for u in ("hour", "day", "month", "year")]
    )


def time_parts(txns: DataFrame) -> DataFrame:
    """Year, month, weekday (Sunday = 0) and hour of each transaction time."""
    ts = F.col("created_at")
    return txns.select(
        "id", "created_at",
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        weekday_sunday_zero(ts).alias("weekday"), F.hour(ts).alias("hour"),
    )


def accounts_with_defaults(accounts: DataFrame, name_default: str = "Sin nombre", balance_default: float = 0) -> DataFrame:
    """Accounts with a default for a missing name and for a missing balance."""
    return accounts.select(
        "id",
        F.coalesce("name", F.lit(name_default)).alias("name_or_default"),
        F.coalesce("balance", F.lit(balance_default)).cast("decimal(18,2)").alias("balance_or_zero"),
    )


def unit_amounts(txns: DataFrame) -> DataFrame:
    """Amount per unit of each transaction; null where the quantity is 0 or missing."""
    return txns.select("id", "amount", "quantity", safe_divide("amount", "quantity").alias("unit_amount"))


def user_name_email_case(users: DataFrame) -> DataFrame:
    """User names in upper case and emails in lower case."""
    return users.select("id", F.upper("name").alias("name_upper"), F.lower("email").alias("email_lower"))


def trimmed_emails(users: DataFrame) -> DataFrame:
    """Emails without surrounding spaces, with their lengths in characters before and after."""
    trimmed = trim_spaces("email")
    return users.select(
        "id", trimmed.alias("email_trimmed"),
        F.char_length("email").alias("email_length"), F.char_length(trimmed).alias("trimmed_length"),
    )


def number_prefixes(accounts: DataFrame, start: int = 1, length: int = 3) -> DataFrame:
    """A one-based slice of each account number (by default its first three characters)."""
    if start < 1:
        raise ValueError("start is one-based and must be at least 1")
    return accounts.select("id", F.substring("number", start, length).alias("number_prefix"))


def account_labels(accounts: DataFrame, separator: str = " ") -> DataFrame:
    """Labels of name and number: once treating missing parts as empty, once null if any is missing."""
    sep = F.lit(separator)
    return accounts.select(
        "id",
        concat_skip_nulls("name", sep, "number").alias("label_lenient"),
        concat_strict("name", sep, "number").alias("label_strict"),
    )


def account_casts(accounts: DataFrame) -> DataFrame:
    """Account number as an integer (null when not one), creation date, and balance as text."""
    return accounts.select(
        "id",
        text_to_bigint("number").alias("number_int"),
        F.to_date("created_at").alias("created_date"),
        decimal_text("balance").alias("balance_text"),
    )
