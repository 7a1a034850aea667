from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.cgk import BenchmarkIndex, find_closest_passages
from kerbside.llm.decontamination import Decontaminator
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def edit_distance(item: list, text: list, anywhere: bool = False) -> int:
    costs = [0 if anywhere else n for n in range(len(text) + 1)]
    for item_token in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for n, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[n] + (item_token != text_token),
                    prev_costs[n + 1] + 1,
                    costs[n] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


@settings(database=None, deadline=None)
@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=12)] * 2)
def test_closest_passage_matches_brute_force(item, text):
    (edits,), (start,), (end,) = find_closest_passages(
        np.array([item]), np.array([len(item)]), np.array([text])
    )
    assert (
        edits
        == edit_distance(item, text, anywhere=True)
        == edit_distance(item, text[start:end])
    )


def test_search_reaches_target_recall_at_max_edits():
    rng = random.Random(6)
    items = [
        random_text(rng, rng.choice([3, 5, 9, 14, 25, 40, 60, 200]), 800)
        for _ in range(300)
    ]
    edited_items = [
        apply_random_edits(rng, item, len(item.split()) // 5) for item in items
    ]
    texts = [
        f"{random_text(rng, rng.randrange(30), 800)} {edited_item} {random_text(rng, n % 30, 800)}"
        for n, edited_item in enumerate(edited_items)
    ]
    matches = (
        BenchmarkIndex(pa.array(items), 0.2, 0.99, 0).search(pa.array(texts)).tolist()
    )

    assert sum(
        text_idx == item_idx for text_idx, item_idx, *_ in matches
    ) >= 0.98 * len(items)
    for text_idx, item_idx, edits, start, n_words in matches:
        words = items[item_idx].split()
        assert (
            edit_distance(words, texts[text_idx].split()[start : start + n_words])
            == edits
            <= len(words) // 5
        )


def test_detects_leaks_at_any_offset_without_false_positives(spark):
    rng = random.Random(7)
    item = random_text(rng, 30)
    other_item = random_text(rng, 20)
    words = item.split()
    rows = [
        (1, f"{random_text(rng, 200_000)} {item}"),
        (2, "!!\n".join(words).upper()),
        (3, " ".join(["lead", *words[:10], "changed", *words[11:], other_item])),
        (None, other_item),
        (4, " ".join(words[:15])),
        (5, " ".join(words[15:])),
        (6, " ".join(reversed(words))),
        (7, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[1]]), ["item_id", "text_hash"]
    )
    benchmark = documents(
        spark,
        [(1, item), (1, item), (None, other_item), (3, None), (4, "?!")],
        ITEM_SCHEMA,
    )
    assert sorted(
        map(tuple, Decontaminator(block_bytes=100).leaks(docs, benchmark).collect()),
        key=str,
    ) == [
        (1, 1, 0, 200_000, 30),
        (2, 1, 0, 0, 30),
        (3, 1, 1, 1, 30),
        (3, None, 0, 31, 20),
        (None, None, 0, 0, 20),
    ]
    clean_docs = Decontaminator().drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and [row[:2] for row in clean_docs.collect()] == rows[4:]
    )


def test_empty_inputs_produce_no_leaks(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    benchmark = documents(spark, [(1, "some words")], ITEM_SCHEMA)
    assert Decontaminator().leaks(docs, documents(spark, [], ITEM_SCHEMA)).count() == 0
    assert Decontaminator().leaks(documents(spark, []), benchmark).count() == 0
    assert Decontaminator().leaks(docs.filter("text IS NULL"), benchmark).count() == 0
