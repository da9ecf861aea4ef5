"""Number formatting for dashboard labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    regexp_replace,
    rint,
    when,
)


def percent_label(rate: Column) -> Column:
    """Format a fraction as a one-decimal percentage, rounding half to even: 0.0625 gives ``6.2%``.

    The decimal point is inserted as text to avoid floating-point artifacts. Zero is unsigned,
    and null or non-finite rates return null.
    """
    tenths = rint(rate * 1000)
    digits = format_string("%02.0f", F.abs(tenths))
    sign = when(tenths < 0, "-").otherwise("")
    label = concat(sign, regexp_replace(digits, r"(\d)\z", ".$1%"))
    return when(F.abs(tenths) < math.inf, label)


def thousands_label(n: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(n, 0)
