"""Choose a stage's partition count from its expected row count.

Spark sizes a stage by its compressed input bytes, up to a fixed number of partitions. When narrow rows then fan out
and are repeatedly grouped and sorted, per-task memory would otherwise grow with the input.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.kerbside.taskRows"
DEFAULT_TASK_ROWS = 400_000


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so each task produces about ``spark.kerbside.taskRows`` of the expected ``n_rows`` rows.

    Spark chooses the partition count for small inputs; for larger ones it is rounded up to a multiple of the core
    count. The partition count does not affect results.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    target_partitions = n_rows / int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    if target_partitions <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return df.repartition(*keys)
    return df.repartition(ceil(target_partitions / cores) * cores, *keys)
