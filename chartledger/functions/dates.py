"""Helpers for run dates, weeks and validity intervals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.model import CURRENT, OPEN_END_DATE, SUPERSEDED


@dataclass(frozen=True)
class RunCalendar:
    """The dates on which a feed was loaded, in ascending order.

    "The previous run" is the preceding date in this calendar, not necessarily yesterday: chart exits only occur on
    run dates. There is at most one value per day regardless of table size, so the dates are embedded in the query
    plan as an array literal and lookups need no join.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "stats_date") -> RunCalendar:
        return cls(
            tuple(sorted(day for (day,) in df.select(column).distinct().collect()))
        )

    @property
    def first(self) -> date | None:
        return self.days[0] if self.days else None

    @property
    def last(self) -> date | None:
        return self.days[-1] if self.days else None

    def as_array(self) -> Column:
        literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")

    def number(self, day: Column | str) -> Column:
        """Return the 1-based index of a run date in the calendar."""
        return F.array_position(
            self.as_array(), F.col(day) if isinstance(day, str) else day
        ).cast("int")

    def after(self, day: Column | str) -> Column:
        """Return the next run date: null after the last run, or the first run date if ``day`` is null."""
        return F.get(self.as_array(), F.coalesce(self.number(day), F.lit(0)))

    def while_valid(self) -> Column:
        """Return an array of the run dates on which a dimension version is valid."""
        return F.filter(self.as_array(), valid_on)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def valid_on(day: Column) -> Column:
    """Return whether a version is valid on a date. The expiration date is exclusive."""
    return (F.col("effective_date") <= day) & (F.col("expiration_date") > day)


def build_validity_columns(next_effective_date: Column) -> dict[str, Column]:
    """Build ``expiration_date`` and ``last_known`` from the next version's effective date (null if there is none)."""
    return {
        "expiration_date": F.coalesce(next_effective_date, F.lit(OPEN_END_DATE)),
        "last_known": F.when(next_effective_date.isNull(), CURRENT).otherwise(
            SUPERSEDED
        ),
    }


def format_validity_dates(versions: DataFrame) -> DataFrame:
    """Format both validity dates as ``yyyy-MM-dd``, for clients whose date types cannot represent ``OPEN_END_DATE``."""
    return versions.withColumns(
        {
            name: F.col(name).cast("string")
            for name in ("effective_date", "expiration_date")
        }
    )
