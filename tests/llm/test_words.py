from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbside.llm.frames import (
    broadcast_if_small,
    collect_most_frequent,
    with_exclusive_prefix_sum,
)
from kerbside.llm.words import (
    tokenize_alphanumeric,
    compute_chunk_spans,
    tokenize_whitespace,
)
from tests.llm.corpora import documents, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00 \t\n\x0b\r\x1c\xa0字", max_size=40), max_size=6
)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, tokens.hashes(), strict=True)))
        == len(set(expected))
        == len(set(tokens.hashes()))
    )


def test_long_token_hash_depends_on_every_byte():
    padding = "x" * 100_000
    texts = [
        f"{padding}a",
        f"{padding}b",
        f"a{padding}",
        "aaaaaaaabbbbbbbbcccccccc",
        "aaaaaaaaccccccccbbbbbbbb",
    ]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes())) == len(texts)


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    plain = tokenize_alphanumeric(pa.array(["élan vital 42 字"]))
    noisy = tokenize_alphanumeric(pa.array(["“ÉLAN”—vital!!\xa0(42)。字"]))
    assert np.array_equal(plain.hashes(), noisy.hashes())


def test_chunks_cover_every_text_once():
    spans = compute_chunk_spans(pa.array(["x" * 30, None, "", "y" * 500, "z"]), 20)
    assert [
        row for start, length in spans for row in range(start, start + length)
    ] == list(range(5))
    assert len(spans) > 1


def test_prefix_sum_spans_range_partitions_within_each_group(spark):
    rows = [(None if n % 5 == 0 else "hot", n, n % 7) for n in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = with_exclusive_prefix_sum(
            documents(spark, rows, "g string, n int, x int"),
            ["g"],
            ["n"],
            col("x"),
            "t",
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.n: row.t for row in totals} == {
        n: sum(y for h, m, y in rows if h == g and m < n) for g, n, _ in rows
    }


def test_collect_and_broadcast_respect_row_limits(spark):
    counts_df = spark.range(1, 101).selectExpr("id", "IF(id > 90, id * id, 1) AS count")
    assert sorted(collect_most_frequent(counts_df, 50)["id"].to_pylist()) == list(
        range(91, 101)
    )
    assert len(collect_most_frequent(counts_df, 0)) == 0
    plans = [
        broadcast_if_small(counts_df, limit)._jdf.queryExecution().analyzed().toString()
        for limit in (100, 99)
    ]
    assert [bool(re.search("ResolvedHint", plan)) for plan in plans] == [True, False]
