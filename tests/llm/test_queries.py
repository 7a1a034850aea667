"""Test the corpus queries against the sample tables."""

from __future__ import annotations

import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from kerbside.llm import definitions, queries
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables(small_data):
    names = ("documents", "pages", "labels", "benchmark", "embeddings")
    return {name: pd.read_parquet(f"{small_data}/{name}.parquet") for name in names}


def run_duckdb_query(statement, **views):
    with duckdb.connect() as connection:
        for name, df in views.items():
            connection.register(name, df)
        return connection.sql(statement).to_arrow_table()


def fold(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_jaccard_groups_match_reference_sql(spark, small_data, tables):
    assert_same_rows(
        queries.jaccard_join(spark, small_data),
        run_duckdb_query(definitions.JACCARD_GROUPS_SQL, **tables),
    )


def test_page_records_match_reference_sql(spark, small_data, tables):
    assert_same_rows(
        queries.archived_pages(spark, small_data),
        run_duckdb_query(definitions.PAGE_RECORDS_SQL, **tables),
    )


def test_class_lm_outperforms_unigram_model_on_held_out_text(spark, small_data, tables):
    ids = tables["documents"].doc_id
    expected = run_duckdb_query(
        definitions.UNIGRAM_SCORES_SQL,
        **tables,
        folds=pd.DataFrame({"doc_id": ids, "held_out": fold(ids, 7) == 2}),
    )
    scores = queries.class_lm_scores(spark, small_data).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out_totals = scores.to_pandas().query("held_out").sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_toxicity_model_meets_accuracy_target_on_held_out_labels(
    spark, small_data, tables
):
    scores = queries.toxicity_scores(spark, small_data).toPandas()
    assert len(scores) == len(tables["documents"]) and scores.held_out.equals(
        fold(scores.doc_id, 5) == 0
    )
    held_out = scores.merge(tables["labels"]).query("held_out")
    assert (
        (held_out.predicted == held_out.toxic).mean()
        > 0.93
        > (held_out.toxic == 0).mean()
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, small_data):
    usage = queries.source_mix(spark, small_data).toPandas()
    sources = usage.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max", "source_size": "first"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    rates = sources.target / np.resize([5, 2, 1], len(sources))
    assert np.allclose(rates[sources.target < 2 * sources.source_size], rates.max())


def test_nearest_neighbours_reach_90_percent_recall(spark, small_data, tables):
    vectors = tables["embeddings"].set_index("vec_id").embedding
    unit_vectors = np.stack([vector / np.linalg.norm(vector) for vector in vectors])
    cosines = pd.DataFrame(unit_vectors @ unit_vectors.T, vectors.index, vectors.index)
    expected = {
        (q, n)
        for q in vectors.index
        if q % 50 == 0
        for n in cosines[q].drop(q).nlargest(5).index
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, small_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_every_verbatim_benchmark_item_is_reported(spark, small_data, tables):
    items = list(tables["benchmark"].itertuples())
    docs = list(tables["documents"].itertuples())
    exact_matches = {
        (doc.doc_id, item.item_id, 0)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        set()
        < exact_matches
        <= {row[:3] for row in queries.benchmark_leaks(spark, small_data).collect()}
    )


def test_only_documents_with_pii_change(spark, small_data, tables):
    joined = (
        queries.pseudonymized_texts(spark, small_data)
        .toPandas()
        .merge(tables["documents"], on="doc_id")
    )
    assert (joined.text_x != joined.text_y).equals(joined.replaced.map(len) > 0)
    pii_pattern = r"\w+\.\d+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    leak_flags = [
        value in row.text_x
        for row in joined.itertuples()
        for value in re.findall(pii_pattern, row.text_y)
    ]
    assert leak_flags and not any(leak_flags)
