"""Aggregates that support map-side partial aggregation and return null when the denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide


def fraction_true(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return avg(condition.cast("int"))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of decimals or integers as a double. The sum is exact, so it is independent of row order."""
    return try_divide(F.sum(value).cast("double"), count(value))


def random_arrival_wait(gap: Column) -> Column:
    """Return the expected wait of a rider arriving at a random time, weighting each gap by its length."""
    return try_divide(F.sum(gap * gap).cast("double"), F.sum(gap).cast("double") * 2)


def coefficient_of_variation(value: Column) -> Column:
    """Return the population standard deviation divided by the mean, using exact sums of one-decimal values."""
    tenths = (value * 10).cast("decimal(14,0)")
    total = F.sum(tenths)
    sum_of_squares = F.sum(tenths * tenths)
    return try_divide(
        sqrt(count(value) * sum_of_squares - total * total), total.cast("double")
    )
