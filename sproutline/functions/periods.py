"""Calendar grains and period-over-period growth."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    lit,
    month,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
)


@dataclass(frozen=True)
class Grain:
    """A calendar granularity whose periods are identified by their start date.

    Each period is compared with its *base period*, which starts ``lag`` days or months earlier.
    """

    name: str
    lag: int
    in_months: bool = False

    def start(self, day: Column) -> Column:
        """Truncate ``day`` to the start of its period. Weeks start on Monday."""
        return day if self.name == "day" else trunc(day, self.name)

    def named_start(self, day: Column) -> Column:
        """Return a ``grain, period`` struct for tables that contain multiple grains."""
        return struct(lit(self.name).alias("grain"), self.start(day).alias("period"))

    def base_period(self, period: Column) -> Column:
        """Return the base period that ``period`` is compared with."""
        return (
            add_months(period, -self.lag)
            if self.in_months
            else date_sub(period, self.lag)
        )

    def position(self, period: Column) -> Column:
        """Return the period's integer index in the same unit as ``lag`` (days or months)."""
        return (
            year(period) * 12 + month(period) if self.in_months else unix_date(period)
        )


DAY = Grain("day", 7)
WEEK = Grain("week", 7)
MONTH = Grain("month", 1, in_months=True)
QUARTER = Grain("quarter", 3, in_months=True)
YEAR = Grain("year", 12, in_months=True)

# 52 weeks, not 365 days, so that a day is compared with the same weekday.
DAY_OVER_YEAR = Grain("day", 364)
MONTH_OVER_YEAR = Grain("month", 12, in_months=True)


def baseline(count: Column, base: Column) -> Column:
    """Return the baseline for growth, falling back to ``count`` when ``base`` is null."""
    return coalesce(base, count)


def growth_rate(count: Column, base: Column) -> Column:
    """Return ``(count - base) / base`` unrounded, or 0.0 when ``base`` is null or zero."""
    return coalesce(try_divide(count - base, base), lit(0.0))
