"""Parsing and arithmetic for counters and ranks."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _parse_digits(text: Column, max_digits: int, sql_type: str) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(sql_type))


def parse_counter(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a 64-bit integer. Signs, spaces, separators and fractions yield null."""
    return _parse_digits(text, 18, "bigint")


def parse_rank(text: Column) -> Column:
    """Parse 1 to 9 ASCII digits as a 32-bit integer. Any other input yields null."""
    return _parse_digits(text, 9, "int")


def change_since_previous(counter: str, window: WindowSpec) -> Column:
    """Return a counter's delta from the previous row in the window, or null on the first row."""
    return F.col(counter) - F.lag(counter).over(window)


def gain_since_previous(counter: str, window: WindowSpec) -> Column:
    """Return a counter's delta from the previous row, or its full value if there is none. Deltas sum to the total."""
    return F.col(counter) - F.coalesce(F.lag(counter).over(window), F.lit(0))


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide by a positive divisor, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
