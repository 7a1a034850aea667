"""Salt hot join keys to distribute their rows across multiple tasks.

Adaptive query execution splits skewed partitions by join input size, so it misses narrow rows that each match a
large payload or many rows. :meth:`SaltPlan.measure` weights each key by its expected output and assigns multiple
salts to hot keys only. Salting does not affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, pmod, xxhash64

from kerbside.operators.joins import join_null_safe
from kerbside.sources.scratch import spool

SALT_ROWS_SETTING = "spark.kerbside.saltRows"
DEFAULT_SALT_ROWS = 1_000_000
# Maximum number of hot keys broadcast with their salt counts. Any other key has under 1/MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(SALT_ROWS_SETTING, str(DEFAULT_SALT_ROWS)))


@dataclass(frozen=True)
class SaltPlan:
    """Salting plan for ``keys``. ``hot`` holds each hot key and its salt count, or ``None`` if no key needs salting."""

    keys: Sequence[str]
    hot: DataFrame | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ) -> SaltPlan:
        """Allocate each key one salt per ``spark.kerbside.saltRows`` rows, counting each row ``weight`` times.

        A null weight marks rows that are known not to be hot; they are filtered out before the shuffle.
        """
        hot_keys = spool(
            df.select(*keys, lit(weight).alias("_weight"))
            .filter("_weight IS NOT NULL")
            .groupBy(*keys)
            .agg(
                expr(
                    f"least(count(*), ceil(sum(_weight) / {get_rows_per_salt(df.sparkSession)})) AS _salts"
                )
            )
            .filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(keys, None if hot_keys.isEmpty() else broadcast(hot_keys))

    def deal(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` column by hashing ``hash_cols``, so salts are deterministic across task retries."""
        return self._with_salt(
            df, coalesce(pmod(xxhash64(*hash_cols), "_salts"), lit(0))
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        hash_cols: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Perform an inner or left join on ``keys``, replicating each hot key's ``right`` rows once per salt."""
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join cannot be salted")
        join_keys = list(self.keys)
        if self.hot is not None:
            all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
            left = self.deal(left, hash_cols)
            right = self._with_salt(right, all_salts)
            join_keys = [*join_keys, "_salt"]
        return (
            join_null_safe(left, right, join_keys, how)
            if null_safe
            else left.join(right, join_keys, how)
        ).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, self.hot, self.keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    how: str = "inner",
    weight: Column | int = 1,
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` using a :class:`SaltPlan` built from ``left``, which is read twice."""
    return SaltPlan.measure(left, keys, weight).join(left, right, hash_cols, how)
