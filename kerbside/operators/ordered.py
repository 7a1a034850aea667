"""Skew-tolerant lag/lead, running aggregates and as-of joins that avoid sending all of a key's rows to one task.

``slice_id`` splits each key's rows into contiguous slices, so it must be non-decreasing in the sort order; see
:class:`TimeSlices`. Each slice is processed independently, and only one or two rows per slice enter a window over
the whole key. Results do not depend on the slice boundaries. A key whose ``slice_id`` is null is not split, and
with ``slice_id=None`` these are plain window functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from kerbside.functions.clock import to_micros
from kerbside.operators.joins import join_null_safe, union_all
from kerbside.operators.slices import TimeSlices
from kerbside.operators.tasks import spread
from kerbside.sources.scratch import checkpoint, spool

UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column | None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Add lag (``previous``) and lead (``following``) columns. Both map output column names to source columns.

    If ``df`` is not yet partitioned by ``keys``, pass its estimated row count as ``n_rows`` to size the partitions.
    """
    previous, following = previous or {}, following or {}

    def maybe_repartition(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        return spread(input_df, n_rows, *partition_cols) if n_rows else input_df

    def build_lag_lead(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        lags = {name: lag(source).over(window) for name, source in previous.items()}
        return lags | {
            name: lead(source).over(window) for name, source in following.items()
        }

    if slice_id is None:
        return maybe_repartition(df, *keys).withColumns(build_lag_lead(*keys))

    slice_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
    boundary_flags = {
        "_first": isnotnull("_part") & isnull(lag("_part").over(slice_window)),
        "_last": isnotnull("_part") & isnull(lead("_part").over(slice_window)),
    }
    sliced = maybe_repartition(
        df.withColumn("_part", slice_id), *keys, "_part"
    ).withColumns(build_lag_lead(*keys, "_part") | boundary_flags)
    boundary_rows = sliced.filter("_first OR _last").withColumns(
        {
            name: when(
                col("_first" if name in previous else "_last"), cross_slice_value
            ).otherwise(col(name))
            for name, cross_slice_value in build_lag_lead(*keys).items()
        }
    )
    return (
        sliced.filter("NOT (_first OR _last)")
        .unionByName(boundary_rows)
        .drop("_part", *boundary_flags)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_id: Column | None,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add cumulative sums and maxima per key, including the current row. Nulls are ignored."""
    sums, maxima = sums or {}, maxima or {}
    agg_exprs = {name: F.sum(value) for name, value in sums.items()}
    agg_exprs |= {name: F.max(value) for name, value in maxima.items()}

    def build_running_aggs(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}

    if slice_id is None:
        return df.withColumns(build_running_aggs(*keys))

    df = checkpoint(df.withColumn("_part", slice_id))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = spool(
        df.filter("_part IS NOT NULL")
        .groupBy(*keys, "_part")
        .agg(*[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()])
        .select(
            *keys,
            "_part",
            *[
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in sums
            ],
            *[
                F.max(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in maxima
            ],
        )
    )
    return (
        join_null_safe(
            df.withColumns(build_running_aggs(*keys, "_part")),
            prefix_aggs,
            [*keys, "_part"],
            "left",
        )
        .withColumns(
            {
                name: expr(
                    f"coalesce({name} + _earlier_{name}, {name}, _earlier_{name})"
                )
                for name in sums
            }
        )
        .withColumns({name: greatest(name, f"_earlier_{name}") for name in maxima})
        .drop("_part", *[f"_earlier_{name}" for name in agg_exprs])
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column | str,
    right_time: str,
    tolerance: timedelta | None,
    slices: TimeSlices,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key at or before it (at or after it if ``forward``).

    The right columns are null when there is no match within ``tolerance``. Both sides are unioned into one
    timeline, so the cost is a sort and no candidate pairs are generated. ``slices`` applies to ``keys[0]``.
    """
    sign = -1 if forward else 1
    value_cols = [name for name in right.columns if name not in keys]
    right_events = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        struct((unix_micros(right_time) * sign).alias("_at"), *value_cols).alias(
            "_offer"
        ),
    )
    left_events = left.withColumn(
        "_time", col(left_time) if isinstance(left_time, str) else left_time
    )
    timeline = union_all([left_events, right_events]).withColumns(
        {"_at": unix_micros("_time") * sign, "_asks": isnull("_offer")}
    )
    slice_id = slices.of("_time", keys[0]) * sign if slices else None
    matched = with_running_aggregates(
        timeline, keys, ["_at", "_asks"], slice_id, maxima={"_match": "_offer"}
    ).filter("_asks")
    in_tolerance = (
        lit(True)
        if tolerance is None
        else expr(f"_at - _match._at <= {to_micros(tolerance)}")
    )
    return matched.select(
        *left.columns,
        *[when(in_tolerance, col(f"_match.{name}")).alias(name) for name in value_cols],
    )
