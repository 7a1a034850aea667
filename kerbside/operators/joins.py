"""Equi-join helpers for cases that ``DataFrame.join`` does not handle directly, such as null keys and skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def meet(
    pairs: DataFrame, left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each key pair to its ``left`` and ``right`` rows, keeping combinations that match on the ``on`` columns.

    ``pairs`` has two columns: the join key for ``left``, then the join key for ``right``. Each pair is joined to the
    side with fewer matching rows first, so a hot key's rows are not duplicated for every pair that references it.
    All three inputs are read more than once.
    """
    left_key, right_key = pairs.columns
    pair_counts = pairs.join(
        left.groupBy(left_key).agg(count("*").alias("_n_left")), left_key
    ).join(right.groupBy(right_key).agg(count("*").alias("_n_right")), right_key)
    left_first = (
        pair_counts.filter("_n_left <= _n_right")
        .join(left, left_key)
        .join(right, [right_key, *on])
    )
    right_first = (
        pair_counts.filter("_n_left > _n_right")
        .join(right, right_key)
        .join(left, [left_key, *on])
    )
    return left_first.unionByName(right_first).drop("_n_left", "_n_right")


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of changed rows, with ``change_type`` and the full ``old`` and ``new`` rows as structs."""
    before = old.select(*keys, struct(*new.columns).alias("old"))
    after = new.select(*keys, struct(*new.columns).alias("new"))
    change_type_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    return (
        join_null_safe(before, after, keys, "full")
        .filter("NOT old <=> new")
        .withColumn("change_type", expr(change_type_sql))
    )
