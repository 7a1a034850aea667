"""Tests for resolving each bus call to the first call of its run."""

from __future__ import annotations

from kerbside.reliability.runs import resolve_run_ids
from tests import building as b
from tests.plans import writes


def test_short_runs_are_not_rewritten_while_resolving_a_long_run(spark):
    long_run_edges = spark.range(9).selectExpr(
        "string(id) AS from_call", "string(id + 1) AS to_call"
    )
    short_run_edges = spark.range(100).selectExpr("'a' || id", "'b' || id")
    with writes() as written:
        run_ids = resolve_run_ids(long_run_edges.union(short_run_edges))
    assert b.rows_of(run_ids) == sorted(
        [(str(n + 1), "0") for n in range(9)] + [(f"b{n}", f"a{n}") for n in range(100)]
    )
    assert spark.read.parquet(*written).count() < 2 * 109
