from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from kerbside.llm.hilbert import hilbert_keys
from kerbside.llm.neighbours import CurveSearch
from tests.llm.corpora import documents, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.3, 100])
def test_out_of_sample_queries_meet_recall_target(spark, spread):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 32))[np.arange(3000) % 37] + spread * rng.normal(
        size=(3000, 32)
    )
    vectors_df = documents(spark, enumerate(points.tolist()), SCHEMA)
    search = CurveSearch(sample_queries=40, page_rows=200)
    actual = search.neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df
    ).collect()

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    expected = {
        (query, int(vec_id))
        for query in range(0, 3000, 20)
        for vec_id in np.argsort(-cosines[query])[:5]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
        for row in actual
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 0.0]),
        *((n, [3.0, 4.0]) for n in range(100, 400)),
        (100, [3.0, 4.0]),
    ]
    rows += [
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (20, [1.0, 2.0, 3.0]),
        (21, [-1.0, -2.0, -3.0]),
    ]
    vectors_df = with_conflicting_columns(
        documents(spark, rows, SCHEMA), ["rank", "score", "place"]
    )
    queries_df = vectors_df.filter("vec_id IN (0, 1, 2, 3, 4, 5, 10, 20, 101, 399)")
    actual = (
        CurveSearch(k=2, n_curves=4, page_rows=2)
        .neighbours(queries_df, vectors_df)
        .collect()
    )
    assert sorted((*row[:3], round(row.score, 9)) for row in actual) == [
        (10, 1, 11, 1.0),
        (10, 2, 100, 0.6),
        (20, 1, 21, -1.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
        (399, 1, 100, 1.0),
        (399, 2, 101, 1.0),
    ]


def test_empty_table_has_no_neighbours(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert CurveSearch().neighbours(empty_df, empty_df).count() == 0
