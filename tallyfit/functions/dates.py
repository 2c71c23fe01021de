"""Timestamp-to-date conversions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier

MICROS_PER_DAY = 86_400_000_000


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({identifier(column)})"
    epoch_days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({epoch_days}))")


def utc_week_start(column: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(column), "week")
