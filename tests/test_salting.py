"""Tests that salting distributes hot join keys across tasks without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from kerbside.operators.joins import join_null_safe
from kerbside.operators.salting import SALT_ROWS_SETTING, SaltPlan
from kerbside.registry import get_all_queries
from tests.comparing import assert_matches_sql_definition


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame: a third of the rows share one key, a third have null keys and the rest are unique."""
    configure(SALT_ROWS_SETTING, 50)
    return spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


def test_only_hot_keys_are_salted_and_bucket_sizes_are_bounded(rows):
    bucket_sizes = Counter(
        (row.key, row["_salt"])
        for row in SaltPlan.measure(rows, ["key"]).deal(rows, ["id"]).collect()
    )
    n_salts = Counter(key for key, _ in bucket_sizes)
    assert {key: n for key, n in n_salts.items() if n > 1} == {0: 6, None: 6}
    assert max(bucket_sizes.values()) < 75


def test_weights_determine_hot_keys_but_single_row_keys_are_not_salted(rows):
    salt_plan = SaltPlan.measure(rows, ["key"], when(col("id") < 5, 10_000))
    assert [tuple(row) for row in salt_plan.hot.collect()] == [(0, 2)]
    assert SaltPlan.measure(rows.limit(0), ["key"]).hot is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup = spark.sql(
        "SELECT * FROM VALUES (0L, 'a'), (0L, 'a'), (1L, 'b'), (NULL, 'c'), (-1L, 'd') AS t(key, value)"
    )
    salt_plan = SaltPlan.measure(rows, ["key"])
    for null_safe, expected in [
        (False, rows.join(lookup, "key", how)),
        (True, join_null_safe(rows, lookup, ["key"], how)),
    ]:
        assert Counter(
            salt_plan.join(rows, lookup, ["id"], how, null_safe).collect()
        ) == Counter(expected.collect())


def test_rejects_join_type_that_preserves_the_replicated_side(rows):
    with pytest.raises(ValueError, match="cannot be salted"):
        SaltPlan(["key"]).join(rows, rows, ["id"], "full")


@pytest.mark.parametrize("name", ["leg_waits", "transfer_waits", "network_islands"])
def test_salting_does_not_change_report_results(spark, tiny_data, configure, name):
    configure(SALT_ROWS_SETTING, 5)
    assert_matches_sql_definition(
        get_all_queries()[name](spark, tiny_data), name, tiny_data
    )
