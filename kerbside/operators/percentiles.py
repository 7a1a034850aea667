"""Exact percentiles for coarsely rounded (low-cardinality) values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, percentile

from kerbside.operators.tasks import spread


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    n_rows: int = 0,
) -> DataFrame:
    """Compute the non-null count ``n`` and linearly interpolated percentiles of ``value_col`` for each key.

    Rows are pre-aggregated into a histogram, so a group's cost depends on its distinct values rather than its row
    count. ``extra_aggs`` run over that histogram, where ``weight`` holds the count of each value.

    If the number of groups grows with the input, pass the estimated row count as ``n_rows`` to size the partitions.
    """
    if n_rows:
        df = spread(df.filter(isnotnull(value_col)), n_rows, *keys, value_col)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count(value_col).alias("weight"))
        .filter("weight > 0")
    )
    if n_rows:
        histogram = spread(histogram, n_rows, *keys)
    percentiles = percentile(
        col(value_col).cast("double"), list(quantiles.values()), col("weight")
    )
    return (
        histogram.groupBy(*keys)
        .agg(F.sum("weight").alias("n"), percentiles.alias("_points"), *extra_aggs)
        .withColumns(
            {name: get("_points", index) for index, name in enumerate(quantiles)}
        )
        .drop("_points")
    )
