from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.set_skipping import (
    OverlapCalculator,
    SkippingIndex,
    find_similar_sets,
)
from kerbside.llm.shingles import TokenSets
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words_of,
)


def make_token_sets(sets: list) -> TokenSets:
    return TokenSets(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        lengths_to_offsets([*map(len, sets)]),
    )


def brute_force_clusters(
    texts: list[str | None], width: int, threshold_pct: int
) -> dict[int, tuple[int, int, int]]:
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in map(words_of, texts)
    ]
    labels, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {n: (len(sets[n]), labels[n], link_counts[n]) for n in range(len(sets))}


def make_overlapping_corpus() -> list[str | None]:
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "one  two",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a a",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    texts += [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(80)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    texts += [random_text(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(60)]
    chain_words = random_text(rng, 160).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.integers(1, 100),
)
def test_similar_pairs_match_brute_force(sets, threshold_pct):
    token_sets = make_token_sets(sets)
    set_ids = np.arange(len(sets))
    actual = {
        (int(b), a)
        for a, matches in find_similar_sets(
            token_sets, set_ids, set_ids, token_sets, threshold_pct
        )
        for b in matches
    }
    pairs = combinations(range(len(sets)), 2)
    assert actual == {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def test_probe_prunes_candidates_by_token_position():
    index = SkippingIndex(make_token_sets([range(2, 12), range(1, 11), range(10)]), 80)
    assert index.probe(np.arange(2, 12))[0].tolist() == [0, 1]


def test_overlaps_are_computed_incrementally_for_similar_sets():
    token_sets = make_token_sets([{*range(20), 20 + n} - {n} for n in range(10)])
    overlaps = OverlapCalculator(token_sets, token_sets, 30)
    set_ids = np.arange(10)
    for probe_id in range(10):
        assert overlaps.of(probe_id, set_ids).tolist() == [
            20 if set_id == probe_id else 18 for set_id in set_ids
        ]
    assert (overlaps.n_counted, overlaps.n_derived) == (10, 90)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 90),
        JaccardJoin(5, 80, block_sets=9),
        JaccardJoin(3, 60, block_shingles=900, common_shingles=0),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    texts = make_overlapping_corpus()
    actual = join.groups(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), ["size", "token", "set_id"]
        )
    ).collect()
    assert len(actual) == len(texts)
    expected = brute_force_clusters(texts, join.shingle_words, join.percent)
    assert {
        row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in actual
    } == expected


def test_skipping_already_connected_tiles_preserves_clusters(spark):
    texts = make_overlapping_corpus()
    deduplicated = JaccardJoin(block_sets=5).keep_one_per_group(
        documents(spark, enumerate(texts))
    )
    expected_ids = {
        component_id
        for _, component_id, _ in brute_force_clusters(texts, 5, 80).values()
    }
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(expected_ids)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    nine_words = " ".join("abcdefghi")
    ten_words = " ".join("abcdefghij")
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, nine_words),
        (2, f"{ten_words} k l"),
        (3, "a b c d e f g h"),
        (4, None),
        (5, None),
        (None, ten_words),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), ["stays", "component_id"]
    ).select("stays", "text", "doc_id")
    deduplicated = JaccardJoin(1, 90).keep_one_per_group(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id or 0, row.stays) for row in deduplicated.collect()) == [
        (n, "mine") for n in (0, 1, 3, 4, 5)
    ]


def test_empty_input_produces_no_clusters(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0
