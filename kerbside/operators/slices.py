"""Split the rows of hot keys into time slices that each fit in one task.

A window partitioned by key sends all of a key's rows to one task. That is fine for a typical stop, but causes skew
for a hub that every collector polls. :meth:`TimeSlices.measure` detects hot keys from two narrow columns and sizes
their slices by row density. The ordered operators then process each slice and reconcile the slice boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    timestamp_micros,
    when,
)

from kerbside.functions.clock import HOUR, time_bucket

SLICE_ROWS_SETTING = "spark.kerbside.sliceRows"
DEFAULT_SLICE_ROWS = 10_000
# Always split a key whose rows would fill more than this many slices, regardless of its share of the data.
FORCE_SPLIT_SLICES = 100
# Maximum number of hot keys with their own slice width. Beyond it, all other keys use the next hottest key's width.
MAX_NAMED_KEYS = 256


def _get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
    )


@dataclass(frozen=True)
class TimeSlices:
    """Slice widths in microseconds for a dataset of ``n_rows`` rows. Falsy if no key is split, which is the default."""

    key: str = ""
    max_rows: int = DEFAULT_SLICE_ROWS
    keys_by_width: dict[int, list[Any]] = field(default_factory=dict)
    other_width: int | None = None
    n_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, key: str, time: str) -> TimeSlices:
        """Detect hot keys, which exceed one task's share of the rows and would cause straggler tasks.

        Each key's width is chosen so that a slice of its peak hour has about ``spark.kerbside.sliceRows`` rows.
        """
        max_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        hourly_stats = df.groupBy(key, time_bucket(time, HOUR)).agg(
            expr("count(*) AS n"),
            expr(f"unix_micros(max({time})) - unix_micros(min({time})) AS burst"),
        )
        micros_per_row = f"min(if(n > {max_rows}, burst, {HOUR}) / n)"
        top_key_stats = (
            hourly_stats.rollup(key)
            .agg(
                expr("sum(n) AS n"),
                expr(f"{micros_per_row} * {max_rows} AS width"),
                expr(f"grouping({key}) AS is_total"),
            )
            .filter(f"n > if(is_total = 1, 0, {max_rows})")
            .orderBy(desc("is_total"), desc("n"), "width")
            .take(MAX_NAMED_KEYS + 2)
        )
        if not top_key_stats:
            return cls(key, max_rows)
        total, *candidates = top_key_stats
        skew_threshold = min(
            total.n // _get_parallelism(df.sparkSession), FORCE_SPLIT_SLICES * max_rows
        )
        hot_keys = [row for row in candidates if row.n > skew_threshold]
        widths = [1 << (max(int(row.width), 1).bit_length() - 1) for row in hot_keys]
        keys_by_width = defaultdict(list)
        for row, width in zip(hot_keys[:MAX_NAMED_KEYS], widths):
            keys_by_width[width].append(row[key])
        other_width = widths[-1] if len(hot_keys) > MAX_NAMED_KEYS else None
        return cls(key, max_rows, dict(keys_by_width), other_width, total.n)

    def uncut(self) -> TimeSlices:
        """Return an instance with the same row count and no split keys."""
        return TimeSlices(n_rows=self.n_rows)

    def __bool__(self) -> bool:
        return bool(self.keys_by_width or self.other_width)

    def is_cut(self) -> Column | None:
        """Return a pushdown-compatible predicate matching split keys, or ``None`` if no keys or all keys are split."""
        if not self.keys_by_width or self.other_width:
            return None
        hot_keys = [key for keys in self.keys_by_width.values() for key in keys]
        is_hot_key = col(self.key).isNotNull() & col(self.key).isin(
            [key for key in hot_keys if key is not None]
        )
        return is_hot_key | col(self.key).isNull() if None in hot_keys else is_hot_key

    def of(self, time: Column | str, key: str | None = None) -> Column | None:
        """Return the slice ID, non-decreasing in ``time``. It is null for unsplit keys, or ``None`` if none is split."""
        if not self:
            return None
        key_col = col(key or self.key)
        slice_exprs = []
        for width, keys in self.keys_by_width.items():
            matches_key = when(key_col.isNull(), None in keys).otherwise(
                key_col.isin(keys)
            )
            slice_exprs.append(when(matches_key, time_bucket(time, width)))
        if self.other_width:
            slice_exprs.append(time_bucket(time, self.other_width))
        return coalesce(*slice_exprs)

    def of_counter(self, counter_col: str) -> Column | None:
        """Return the slice ID for rows ordered by a counter instead of a timestamp."""
        if not self:
            return None
        is_split = isnotnull(self.of(timestamp_micros(lit(0))))
        return when(is_split, floor(col(counter_col) / self.max_rows))
