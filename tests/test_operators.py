"""Compare the generic operators with plain Python implementations on skewed data with one hot key."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.functions.clock import MINUTE
from kerbside.operators import slices as slicing
from kerbside.operators.components import connected_components
from kerbside.operators.joins import diff_rows, meet
from kerbside.operators.ordered import asof_join, with_lag_lead, with_running_aggregates
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.slices import SLICE_ROWS_SETTING, TimeSlices
from kerbside.sources.summaries import create_local_dataframe
from tests import building as b

KEYS = ["hub"] * 6 + ["a", "b", None]
PARTITION_EXPRS = [None, "t div 25", "t", "if(key = 'hub', t div 7, NULL)"]


def timeline(spark):
    rng = random.Random(1)
    rows = [
        (t, rng.choice(KEYS), rng.choice([None, None, *range(-5, 5)]))
        for t in range(300)
    ]
    return rows, create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "t int, key string, value int"
    )


@pytest.mark.parametrize("part", PARTITION_EXPRS)
def test_lag_lead(spark, part):
    rows, df = timeline(spark)
    expected = []
    for t, key, value in rows:
        preceding = [None] + [v for u, k, v in rows if k == key and u < t]
        following = [v for u, k, v in rows if k == key and u > t] + [None]
        expected.append((t, key, value, preceding[-1], following[0]))
    actual = with_lag_lead(
        df, ["key"], ["t"], part and expr(part), {"before": "value"}, {"after": "value"}
    )
    assert b.rows_of(actual) == expected


@pytest.mark.parametrize("part", PARTITION_EXPRS)
def test_running_aggregates(spark, part):
    rows, df = timeline(spark)
    expected = []
    for t, key, value in rows:
        window = [v for u, k, v in rows if k == key and u <= t and v is not None]
        expected.append(
            (t, key, value, sum(window) if window else None, max(window, default=None))
        )
    actual = with_running_aggregates(
        df, ["key"], ["t"], part and expr(part), {"total": "value"}, {"peak": "value"}
    )
    assert b.rows_of(actual) == expected


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    "slices",
    [TimeSlices(), TimeSlices("key", keys_by_width={2 * MINUTE: ["hub", None]})],
)
def test_asof_join(spark, slices, forward):
    rng = random.Random(2)
    tolerance = timedelta(minutes=7)

    def make_event():
        return rng.choice(KEYS), b.at("07:00") + timedelta(minutes=rng.randint(0, 200))

    left_rows = [(n, *make_event()) for n in range(150)]
    right_rows = [make_event() for _ in range(50)]
    expected = []
    for n, key, left_time in left_rows:
        low, high = (
            (left_time, left_time + tolerance)
            if forward
            else (left_time - tolerance, left_time)
        )
        candidates = [
            time
            for k, time in right_rows
            if key is not None and k == key and low <= time <= high
        ]
        expected.append(
            (n, key, left_time, (min if forward else max)(candidates, default=None))
        )
    left_df = create_local_dataframe(
        spark, [*left_rows, (150, "hub", None)], "n int, key string, asked timestamp"
    )
    right_df = create_local_dataframe(
        spark, [*right_rows, ("hub", None)], "key string, offered timestamp"
    )
    actual = asof_join(
        left_df, right_df, ["key"], "asked", "offered", tolerance, slices, forward
    )
    assert b.rows_of(actual) == [*expected, (150, "hub", None, None)]


def test_slice_width_adapts_to_key_density(spark, monkeypatch):
    intervals = {
        "burst": timedelta(milliseconds=5),
        "hub": timedelta(seconds=20),
        "busy": timedelta(minutes=5),
    }
    rows = [
        (key, b.at("07:00") + n * interval)
        for key, interval in intervals.items()
        for n in range(1000)
    ]
    rows += [("quiet", b.at("07:00", day=n)) for n in range(50)]
    df = create_local_dataframe(
        b.make_session(spark, {SLICE_ROWS_SETTING: 50}),
        rows,
        "key string, time timestamp",
    )
    monkeypatch.setattr(slicing, "MAX_NAMED_KEYS", 2)

    slices = TimeSlices.measure(df, "key", "time")
    max_sizes_df = (
        df.groupBy("key", slices.of("time")).count().groupBy("key").agg(F.max("count"))
    )
    assert sorted(slices.keys_by_width.values()) == [["burst"], ["hub"]]
    assert all(
        25 <= size <= 51 for key, size in b.rows_of(max_sizes_df) if key in intervals
    )
    assert not TimeSlices.measure(df.filter("key = 'quiet'"), "key", "time")


def test_long_histories_without_skew_are_not_sliced(spark):
    df = b.make_session(spark, {SLICE_ROWS_SETTING: 50}).range(100_000)
    assert not TimeSlices.measure(
        df.selectExpr("id % 1000 AS key", "timestamp_seconds(id) AS time"),
        "key",
        "time",
    )


def test_meet_returns_shared_neighbours_of_each_pair(spark):
    rng = random.Random(3)
    edges = sorted(
        {(rng.choice(["hub", *"abcdef"]), rng.randint(0, 9)) for _ in range(30)}
        | {("hub", n) for n in range(10)}
    )
    pairs = [(x, y) for x in ("hub", "a", "b", "z") for y in ("hub", "a", "c")]
    actual = meet(
        create_local_dataframe(spark, pairs, "x string, y string"),
        create_local_dataframe(spark, edges, "x string, line int"),
        create_local_dataframe(spark, edges, "y string, line int"),
        ["line"],
    )
    expected = [
        (x, y, line)
        for x, y in pairs
        for line in range(10)
        if (x, line) in edges and (y, line) in edges
    ]
    assert b.rows_of(actual, "x", "y", "line") == sorted(expected)


def test_diff_rows_uses_null_safe_equality(spark):
    old_df = create_local_dataframe(
        spark, [(None, 1), ("a", None), ("b", None), ("c", 3)], "key string, value int"
    )
    new_df = create_local_dataframe(
        spark, [(None, 1), ("a", None), ("b", 2), ("d", None)], "key string, value int"
    )
    actual = b.rows_of(diff_rows(old_df, new_df, ["key"]), "key", "change_type")
    assert actual == [("b", "updated"), ("c", "deleted"), ("d", "inserted")]


def test_exact_percentiles(spark):
    rows, df = timeline(spark)
    for key, n, low, high in b.rows_of(
        exact_percentiles(df, ["key"], "value", {"low": 0.1, "high": 0.77})
    ):
        values = [v for _, k, v in rows if k == key and v is not None]
        assert (n, low, high) == pytest.approx(
            (len(values), *np.quantile(values, [0.1, 0.77]))
        )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    nodes_by_component = {}
    for node, component in b.rows_of(
        connected_components(create_local_dataframe(spark, edges * 2, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [5000],
    ]
