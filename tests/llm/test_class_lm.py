from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from kerbside.llm.class_lm import TRANSITION_PRIOR, ClassBigramModel
from kerbside.llm.words import tokenize_whitespace
from tests.llm.corpora import documents, with_conflicting_columns, words_of

PARTS_OF_SPEECH = [
    [f"{part}{n}" for n in range(8)] for part in ("article", "noun", "verb")
]
END = " "


def generate_sentences(n: int) -> list[str]:
    rng = random.Random(4)
    return [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * rng.randrange(1, 5))
        for _ in range(n)
    ]


def get_word_class(model: ClassBigramModel, word: str) -> int:
    return int(
        model.classes[
            model.lexicon.look_up(tokenize_whitespace(pa.array([word])))[2][0]
        ]
    )


def test_exchange_clustering_learns_parts_of_speech_and_word_order(spark):
    model = ClassBigramModel.fit(
        documents(spark, enumerate(generate_sentences(400))), n_classes=4
    )
    assert sorted(
        tuple({get_word_class(model, word) for word in words})
        for words in PARTS_OF_SPEECH
    ) == [(1,), (2,), (3,)]
    eval_texts = ["article1 noun2 verb3", "verb3 noun2 article1", "xq zzv qqj"]
    fluent, backwards, unseen = (
        model.scores(documents(spark, enumerate(eval_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.score > fluent.base_score == pytest.approx(backwards.base_score)
    assert fluent.perplexity < 10 < min(backwards.perplexity, unseen.perplexity)


def test_scores_match_reference_when_most_words_are_not_broadcast(spark):
    train_texts = [
        *generate_sentences(60),
        None,
        "",
        "É é ONCE",
        "twice",
        "twice",
        "again " * 40_000,
    ]
    eval_rows = [
        *enumerate([*train_texts, "never seen noun1"]),
        (0, train_texts[0]),
        (None, "noun1"),
    ]
    model = ClassBigramModel.fit(
        documents(spark, enumerate(train_texts)),
        n_classes=5,
        passes=2,
        own_units=6,
        ending_units=70,
        broadcast_words=6,
    )
    sequences = [[END, *words_of(text), END] for text in train_texts]
    counts = Counter(token for tokens in sequences for token in tokens[1:])
    classes = {word: get_word_class(model, word) for word in [*counts, "never", "seen"]}
    transitions = Counter(
        (classes[a], classes[b]) for tokens in sequences for a, b in pairwise(tokens)
    )
    class_tokens = Counter(classes[token] for token in counts.elements())
    class_words = Counter(classes[word] for word in counts)

    def bigram_probability(previous: str, word: str) -> float:
        a, b = classes[previous], classes[word]
        emission = (
            1
            if word == END
            else (counts[word] + 1) / (class_tokens[b] + class_words[b] + 1)
        )
        return (
            (transitions[a, b] + TRANSITION_PRIOR)
            / (class_tokens[a] + 5 * TRANSITION_PRIOR)
            * emission
        )

    rows = model.scores(
        with_conflicting_columns(documents(spark, eval_rows), ["row", "word", "score"])
    ).collect()
    assert len(rows) == len(eval_rows)
    n_tokens = counts.total()
    for row in rows:
        tokens = [*words_of(dict(eval_rows)[row.doc_id]), END]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(t in counts for t in tokens),
            n_tokens,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(
            sum(
                math.log10(bigram_probability(*pair))
                for pair in pairwise([END, *tokens])
            )
        )


def test_many_words_sharing_a_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{part}{n}ing" for n in range(2500)] for part in ("noun", "verb"))
    texts = [f"the {noun} sleeps" for noun in nouns] + [
        f"we {verb} it" for verb in verbs
    ]
    model = ClassBigramModel.fit(
        documents(spark, enumerate([*texts * 5, "the oneing sleeps", "we twoing it"])),
        8,
    )
    assert not {get_word_class(model, noun) for noun in nouns} & {
        get_word_class(model, verb) for verb in verbs
    }
    assert (
        get_word_class(model, "oneing")
        == get_word_class(model, "twoing")
        == get_word_class(model, "unseening")
    )


def test_scores_are_independent_of_broadcast_limit(spark):
    texts = [*generate_sentences(100), "again " * 300, "once noun1 only", None]
    train_docs, eval_docs = (
        documents(spark, enumerate(split))
        for split in (texts, [*texts, "never seen noun1 again"])
    )
    broadcast_scores, join_scores = (
        ClassBigramModel.fit(train_docs, n_classes=5, passes=2, broadcast_words=n)
        .scores(eval_docs)
        .sort("doc_id")
        .collect()
        for n in (100, 3)
    )
    assert [tuple(row) for row in join_scores] == [
        pytest.approx(tuple(row)) for row in broadcast_scores
    ]


def test_model_fit_on_empty_corpus_scores_all_tokens_as_unknown(spark):
    model = ClassBigramModel.fit(documents(spark, []), passes=1)
    row = model.scores(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0
    assert model.scores(documents(spark, [])).count() == 0
