"""Building blocks for native expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body's lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(items: Column, term: Callable[[Column], Column]) -> Column:
    """The sum of a term over an array, as a double."""
    return aggregate(items, lit(0.0), lambda before, item: before + term(item))


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item combined with all before it, by an associative function.

    The reach doubles at every step, which takes n log n time where appending would take n².
    """

    def step(partial: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            partial,
            lambda item, i: when(i < reach, item).otherwise(
                combine(partial[i - reach], item)
            ),
        )

    def scan(bound: Column) -> Column:
        last_power = log2(greatest(size(bound), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_power), bound, step)

    return let(items, scan)
