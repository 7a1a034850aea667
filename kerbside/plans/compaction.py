"""Compact the small files that frequent loads write to the raw history into a few files per date partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    octet_length,
)

from kerbside.operators.joins import union_all
from kerbside.sources.tables import COMMIT_COLUMN, Table

TARGET_FILE_BYTES = 32 << 20


def compact_history(
    raw_table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each date partition that spans multiple commits to about ``target_file_bytes`` of payload per file.

    Each partition is committed separately, so a rerun resumes with the remaining ones. Replaced files are retained
    for active readers; ``Table.unused_folders`` lists them.
    """
    for day, commits in raw_table.last_commit().live.items():
        if len(commits) > 1:
            payload_bytes = (
                raw_table.read([day]).agg(F.sum(octet_length("payload"))).first()[0]
                or 0
            )
            raw_table.compact(
                day, min(payload_bytes // target_file_bytes + 1, len(commits))
            )


def build_compaction_report(
    raw_table: Table, version_before: int, delivered: DataFrame
) -> DataFrame:
    """Summarise compaction per date partition.

    Reports the load and file counts at ``version_before``, the current file count, row count and checksum, and the
    row count in ``delivered``.
    """
    file_name = input_file_name()
    checksum_sql = "bigint(conv(left(sha2(id || '|' || bus_stop_code || '|' || payload, 256), 8), 16, 10)) AS checksum"
    dfs = [
        raw_table.read(as_of=version_before, with_commit=True).select(
            "poll_date", COMMIT_COLUMN, file_name.alias("old_file")
        ),
        raw_table.read().select(
            "poll_date", file_name.alias("new_file"), expr(checksum_sql)
        ),
        delivered.select("poll_date", lit(True).alias("is_delivered")),
    ]
    return (
        union_all(dfs)
        .groupBy("poll_date")
        .agg(
            count_distinct(COMMIT_COLUMN).alias("n_loads"),
            count_distinct("old_file").alias("n_files_before"),
            count_distinct("new_file").alias("n_files_after"),
            count("new_file").alias("n_rows"),
            F.sum("checksum").alias("checksum"),
            count("is_delivered").alias("n_delivered"),
        )
    )
