"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    desc_nulls_last,
    floor,
    lit,
    log2,
    spark_partition_id,
)

from kerbside.operators.salting import salted_join
from kerbside.session import apply_defaults
from kerbside.sources.scratch import spool

# Broadcast row limit for tables with a few numeric columns: under 100 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000
# Config key that lowers the limit for memory-constrained executors.
BROADCAST_ROWS_SETTING = "spark.kerbside.broadcastRows"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise and count a narrow ``df``, adding a broadcast hint if it is small; otherwise joins shuffle it."""
    materialized = spool(df)
    return (
        broadcast(materialized)
        if _fits_broadcast_limit(materialized, max_rows)
        else materialized
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a narrow ``lookup_df``, broadcasting it if small and salting otherwise."""
    materialized = spool(lookup_df)
    if _fits_broadcast_limit(materialized, MAX_BROADCAST_ROWS):
        return df.join(broadcast(materialized), keys, how)
    return salted_join(df, materialized, keys, [spread_by], how)


def _fits_broadcast_limit(df: DataFrame, max_rows: int) -> bool:
    return df.count() <= min(
        max_rows, int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(max_rows)))
    )


class _PickledByValue:
    """Unpickles as the wrapped object. Uses cloudpickle to ship its class the same way Spark ships task code."""

    def __init__(self, value: object):
        self._packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or index of bounded size. A plain broadcast would need its class installed on executors."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def collect_most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows with the highest positive ``count``, without sorting the table.

    Log-scale buckets about 9% wide are included or excluded whole, so ties never depend on row order.
    """
    bucket = floor(log2("count") * 8)
    min_bucket, total_rows = None, 0
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows > max_rows:
            break
        min_bucket = bucket_id
    return counts.filter(bucket >= lit(min_bucket)).toArrow()


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over preceding rows in each ``group_by`` group, sorted by ``order_by``.

    Rows are range-partitioned so that large groups are spread across tasks. A carry row holding the group's total
    from earlier partitions is then prepended to each range. ``df`` is evaluated twice.
    """
    partitioned = spool(
        df.withColumn("_amount", amount.cast("long"))
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    carry_window = Window.partitionBy(*group_by or [col("_range").isNull()]).orderBy(
        "_range"
    )
    carry_rows = (
        partitioned.groupBy(*group_by, "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {
                "_amount": F.sum("_amount").over(carry_window) - col("_amount"),
                "_carry": lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(desc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, F.sum("_amount").over(running_window) - col("_amount"))
        .filter("_carry IS NULL")
        .drop("_amount", "_range", "_carry")
    )
