from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.factorization import FactorizationMachine, TrainingConfig
from kerbside.llm.toxicity import TERM_BITS, ToxicityModel, hash_terms
from tests.llm.corpora import documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def test_learns_term_interactions_that_a_linear_model_cannot():
    # Synthetic vocabulary: each adjective is toxic with one of the nouns and harmless with the other.
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    texts = [
        f"{random_text(rng, 12, 300)} {('snarfish', 'glumpy')[a]} {('zorbs', 'quells')[b]}"
        for a, b in pairs
    ]
    features = hash_terms(pa.array(texts))
    labels = np.array([a == b for a, b in pairs])
    batches = [
        (hash_terms(pa.array(texts[n : n + 50])), labels[n : n + 50])
        for n in range(0, 1000, 50)
    ]

    def held_out_accuracy(rank: int) -> float:
        model = FactorizationMachine.fit(
            batches, 1 << TERM_BITS, TrainingConfig(rank=rank)
        )
        return np.mean((model.probabilities(features)[1000:] >= 0.5) == labels[1000:])

    assert held_out_accuracy(rank=4) > 0.97 and held_out_accuracy(rank=0) < 0.6


@pytest.fixture(scope="module")
def labelled(spark):
    # "snarfish" is an insult made up for the test.
    rng = random.Random(2)
    texts = [
        (n, random_text(rng, 40, 400) + " snarfish" * 2 * (n % 5 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    return (
        documents(spark, [*texts, texts[0], (400, None), (None, "w1")]),
        documents(
            spark,
            [*labels, (0, 0), (400, 0), (1, None), (None, 1), (999, 1)],
            LABEL_SCHEMA,
        ),
    )


def test_scores_full_texts_and_edge_case_rows(spark, labelled):
    model = ToxicityModel.fit(*labelled)
    filler = "plain filler " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, filler),
        (4, f"{filler} SNARFISH!! snarfishly, snarfish"),
        (None, "snarfish " * 3),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[1]]), ["score", "predicted"]
    )
    scores = model.scores(docs_df).collect()
    assert [row.predicted for row in scores] == [0, 0, 0, 1, 1, 0]
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and scores[0].score == scores[1].score
    )
    assert [(row.doc_id, row.score) for row in model.drop_toxic(docs_df).collect()] == [
        (n, "mine") for n in (1, 2, 3, 2)
    ]


def test_bounded_training_sample_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    sampled_scores, repartitioned_scores, full_scores = (
        ToxicityModel.fit(df, labels_df, **limits).scores(docs_df).collect()
        for df, limits in [
            (docs_df, {"max_bytes": 9000}),
            (docs_df.repartition(5), {"max_bytes": 9000}),
            (docs_df, {}),
        ]
    )
    assert sampled_scores == repartitioned_scores != full_scores


def test_empty_training_set_predicts_no_toxic_documents(spark, labelled):
    model = ToxicityModel.fit(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert model.scores(labelled[0]).filter("predicted = 1").count() == 0
    assert model.scores(documents(spark, [])).count() == 0
