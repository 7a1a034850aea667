"""A Brown class bigram language model: ``P(word | previous) = P(class | previous class) * P(word | class)``.

Classes are learned by exchange clustering over the bigrams of all training text. Every word that meets a minimum
count is its own clustering unit, regardless of vocabulary size. Rarer words have too few contexts, so those sharing a
suffix are clustered as one unit, which also gives unseen words a class. Emission probabilities use each word's own
count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from kerbside.llm.arrays import segment_sums, to_list_array
from kerbside.llm.exchange import (
    BOUNDARY,
    CONTEXT_SCHEMA,
    cluster_units,
    build_context_rows,
    aggregate_contexts,
)
from kerbside.llm.frames import (
    select_id_and_text,
    collect_most_frequent,
    broadcast_object,
    with_exclusive_prefix_sum,
)
from kerbside.llm.words import TokenizedTexts, tokenize_whitespace, iter_text_chunks
from kerbside.sources.scratch import spool

SUFFIX_BYTES = 3
# Additive smoothing pseudocount for each class bigram.
TRANSITION_PRIOR = 0.5
# Approximate number of bigrams a task buffers before counting them.
BIGRAM_BUFFER_SIZE = 2_000_000
# A bigram is unresolved if either word is missing from the lexicon. A missing word carries its hash and uses its
# suffix's unit or class until the vocabulary join; a word in the lexicon has a null hash.
UNRESOLVED_BIGRAM_SCHEMA = "first_word long, second_word long, first int, second int"
PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, "
    f"open_bigrams array<struct<{UNRESOLVED_BIGRAM_SCHEMA}>>"
)


class Lexicon:
    """Lookup table of counts and units for the most frequent words, falling back to suffix units for the rest."""

    def __init__(self, top_words: pa.Table, own_units: int, ending_units: int):
        self._words = pd.Index(top_words["word"].to_numpy())
        self._first_ending = 1 + own_units
        self._ending_units = ending_units
        self.n_units = 1 + own_units + ending_units
        # Append sentinel entries for lookup misses (position -1).
        self._units = np.append(top_words["unit"].to_numpy(), BOUNDARY)
        self.log_counts = np.append(np.log10(top_words["count"].to_numpy() + 1.0), 0)

    def look_up(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word hashes, lexicon positions and the unit sequence with a boundary after each text.

        A word missing from the lexicon gets position -1 and its suffix's unit.
        """
        hashes = words.hashes().view(np.int64)
        positions = self._words.get_indexer(hashes)
        suffix_units = self._first_ending + _hash_suffixes(words, self._ending_units)
        units = np.where(positions >= 0, self._units[positions], suffix_units).astype(
            np.int32
        )
        return hashes, positions, np.insert(units, words.bounds[1:], BOUNDARY)


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``vocabulary`` is a materialized table of every training word with its count and class."""

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 32,
        passes: int = 8,
        own_units: int | None = None,
        ending_units: int = 2048,
        broadcast_words: int = 500_000,
        min_count: int = 5,
    ) -> ClassBigramModel:
        """Fit the model on every row of ``docs``, including duplicates. Null text is treated as empty.

        Tokens are the ASCII-lowercased words plus one end-of-text token. Every word seen at least ``min_count`` times
        gets its own unit, up to ``own_units`` words if set. ``broadcast_words`` caps the broadcast lexicon and does
        not affect scores: the units, classes and counts of all other words are resolved by a join.
        """
        if n_classes < 2 or broadcast_words < (own_units or 0):
            raise ValueError(
                "at least two classes are needed, and own_units must not exceed broadcast_words"
            )
        texts = docs.select(F.col("text").cast("string"))
        word_counts = spool(
            texts.mapInArrow(
                partial(_count_words, ending_units), "word long, ending int, count long"
            )
            .groupBy("word", "ending")
            .agg(F.sum("count").alias("count"))
        )
        vocabulary, n_word_units = _with_units(word_counts, min_count, own_units)
        lexicon = Lexicon(
            _collect_top_words(vocabulary, own_units or 0, broadcast_words),
            n_word_units,
            ending_units,
        )
        lexicon_broadcast = broadcast_object(docs.sparkSession, lexicon)
        lexicon_contexts = texts.mapInArrow(
            partial(_count_lexicon_bigrams, lexicon_broadcast), CONTEXT_SCHEMA
        )
        unresolved = texts.mapInArrow(
            partial(_emit_unresolved_bigrams, lexicon_broadcast),
            UNRESOLVED_BIGRAM_SCHEMA,
        )
        joined_contexts = (
            _join_vocabulary(
                unresolved, vocabulary.where(F.col("unit") <= n_word_units), "unit"
            )
            .select("first", "second")
            .mapInArrow(partial(_count_joined_bigrams, lexicon.n_units), CONTEXT_SCHEMA)
        )
        contexts = aggregate_contexts(
            lexicon_contexts.union(joined_contexts), lexicon.n_units
        )
        lexicon_broadcast.unpersist()
        classes, transitions = cluster_units(
            contexts, lexicon.n_units, n_classes, passes
        )

        vocabulary = spool(
            vocabulary.mapInArrow(
                partial(_assign_word_classes, classes),
                "word long, count long, class int",
            )
        )
        class_sizes = vocabulary.groupBy("class").agg(count("*").alias("n")).toArrow()
        words_per_class = np.bincount(
            class_sizes["class"].to_numpy(), class_sizes["n"].to_numpy(), n_classes
        )
        words_per_class[BOUNDARY] = 1
        return cls(vocabulary, lexicon, classes, transitions, words_per_class)

    def log_steps(self) -> np.ndarray:
        """Return the matrix of ``log10(P(class | previous class) * P(zero-count word | class))``.

        Emissions use add-one smoothing with one unseen word per class, so a token's log10 probability is its entry
        here plus ``log10(count + 1)``. The boundary class emits only the end-of-text token.
        """
        smoothed = self.transitions + TRANSITION_PRIOR
        allows_unseen = np.arange(len(smoothed)) != BOUNDARY
        emission_totals = (
            self.transitions.sum(axis=0) + self.words_per_class + allows_unseen
        )
        return np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Compute each row's ``score`` (the log10 probability of its text) and per-token ``perplexity``.

        The result also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
        ``base_score`` (an add-one unigram baseline). Null or blank text has only the end-of-text token. Duplicate rows
        and null ids are scored normally, and other columns are ignored.
        """
        n_end_tokens = int(self.transitions[:, BOUNDARY].sum())
        n_tokens = int(self.transitions.sum())
        vocab_size = int(self.words_per_class.sum()) - (n_end_tokens == 0)
        log_steps = self.log_steps()
        model_broadcast = broadcast_object(
            docs.sparkSession, (self.lexicon, self.classes, log_steps, n_end_tokens)
        )
        partial_scores = spool(
            select_id_and_text(docs)
            .mapInArrow(
                partial(_compute_partial_scores, model_broadcast), PARTIAL_SCORE_SCHEMA
            )
            .withColumn("row", monotonically_increasing_id())
        )
        log_step = get(
            lit(log_steps.ravel()), F.col("first") * len(log_steps) + F.col("second")
        )
        rare_word_scores = (
            _join_vocabulary(
                partial_scores.select("row", inline("open_bigrams")),
                self.vocabulary,
                "class",
            )
            .groupBy("row")
            .agg(
                count("second_count").alias("n_rare"),
                F.sum(log10(F.col("second_count") + 1)).alias("log_rare"),
                F.sum(log_step).alias("log_open"),
            )
        )
        log_counts = F.col("log_counts") + coalesce("log_rare", lit(0.0))
        score = log_counts + F.col("log_classes") + coalesce("log_open", lit(0.0))
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0)").alias("n_known"),
            lit(n_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - F.col("n_tokens") * float(np.log10(n_tokens + vocab_size + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _with_units(
    word_counts: DataFrame, min_count: int, own_units: int | None
) -> tuple[DataFrame, int]:
    """Return each word with its ``unit``, and the count of single-word units (numbered by descending frequency)."""
    is_frequent = F.col("count") >= min_count
    frequent_words = word_counts.where(is_frequent).withColumn(
        "rarity", -F.col("count")
    )
    n_word_units = (
        frequent_words.count()
        if own_units is None
        else min(frequent_words.count(), own_units)
    )
    ranked = with_exclusive_prefix_sum(
        frequent_words, [], ["rarity", "word"], lit(1), "rank"
    )
    unit = 1 + when(F.col("rank") < n_word_units, F.col("rank")).otherwise(
        n_word_units + F.col("ending")
    )
    words = ranked.unionByName(
        word_counts.where(~is_frequent), allowMissingColumns=True
    )
    return (
        spool(words.select("word", "count", unit.cast("int").alias("unit"))),
        n_word_units,
    )


def _join_vocabulary(
    bigrams: DataFrame, vocabulary: DataFrame, value_col: str
) -> DataFrame:
    """Left-join ``vocabulary`` to look up ``value_col`` and the count for each unresolved word in ``bigrams``."""
    lookup = vocabulary.select("word", "count", value_col)
    for side, other_side in (("first", "second"), ("second", "first")):
        is_unresolved = isnotnull(f"{side}_word")
        # A resolved word uses the other word's hash as its join key to avoid skew from null keys.
        bigrams = (
            bigrams.withColumn("word", coalesce(f"{side}_word", f"{other_side}_word"))
            .join(lookup, "word", "left")
            .withColumn(side, coalesce(when(is_unresolved, F.col(value_col)), side))
            .withColumn(f"{side}_count", when(is_unresolved, F.col("count")))
            .drop(*lookup.columns)
        )
    return bigrams


def _collect_top_words(
    vocabulary: DataFrame, min_words: int, max_words: int
) -> pa.Table:
    top_words = collect_most_frequent(vocabulary, max_words)
    if len(top_words) >= min_words:
        return top_words
    return vocabulary.orderBy(desc("count"), "word").limit(min_words).toArrow()


def _hash_suffixes(words: TokenizedTexts, ending_units: int) -> np.ndarray:
    return (words.endings(SUFFIX_BYTES) >> np.uint64(33)).astype(
        np.int32
    ) % ending_units


def _count_words(
    ending_units: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_whitespace(chunk["text"])
        codes, unique_hashes = pd.factorize(words.hashes().view(np.int64))
        suffix_buckets = np.empty(len(unique_hashes), np.int32)
        suffix_buckets[codes] = _hash_suffixes(words, ending_units)
        yield pa.record_batch(
            {
                "word": unique_hashes,
                "ending": suffix_buckets,
                "count": np.bincount(codes),
            }
        )


def _find_unresolved_bigrams(
    words: TokenizedTexts, hashes: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a mask of tokens that end an unresolved bigram, and those bigrams with their tokens' ``values``."""
    is_missing = np.insert(positions < 0, words.bounds[1:], False)
    hashes = np.insert(hashes, words.bounds[1:], 0)
    is_unresolved = is_missing | np.roll(is_missing, 1)
    end_indices = np.flatnonzero(is_unresolved)
    return is_unresolved, pa.record_batch(
        {
            "first_word": pa.array(
                hashes[end_indices - 1], mask=~is_missing[end_indices - 1]
            ),
            "second_word": pa.array(hashes[end_indices], mask=~is_missing[end_indices]),
            "first": values[end_indices - 1].astype(np.int32),
            "second": values[end_indices].astype(np.int32),
        }
    )


def _count_bigrams_buffered(
    bigrams: Iterable[np.ndarray], n_units: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for chunk in bigrams:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= BIGRAM_BUFFER_SIZE:
            yield from build_context_rows(*np.hstack(buffer), n_units)
            buffer, n_buffered = [], 0
    if buffer:
        yield from build_context_rows(*np.hstack(buffer), n_units)


def _count_lexicon_bigrams(
    sent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_resolved_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        words = tokenize_whitespace(chunk["text"])
        hashes, positions, units = sent.value.look_up(words)
        is_resolved = ~_find_unresolved_bigrams(words, hashes, positions, units)[0]
        return np.stack([np.roll(units, 1)[is_resolved], units[is_resolved]])

    return _count_bigrams_buffered(
        map(extract_resolved_bigrams, iter_text_chunks(batches)), sent.value.n_units
    )


def _emit_unresolved_bigrams(
    sent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_whitespace(chunk["text"])
        yield _find_unresolved_bigrams(words, *sent.value.look_up(words))[1]


def _count_joined_bigrams(
    n_units: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _count_bigrams_buffered(
        (np.stack([col.to_numpy() for col in batch.columns]) for batch in batches),
        n_units,
    )


def _assign_word_classes(
    classes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_classes = classes[batch["unit"].to_numpy()].astype(np.int32)
        yield pa.record_batch(
            {"word": batch["word"], "count": batch["count"], "class": word_classes}
        )


def _compute_partial_scores(
    sent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's score terms, excluding ``open_bigrams`` and the counts of words missing from the lexicon."""
    lexicon, classes, log_steps, n_end_tokens = sent.value
    for chunk in iter_text_chunks(batches):
        words = tokenize_whitespace(chunk["text"])
        hashes, positions, units = lexicon.look_up(words)
        class_ids = classes[units]
        is_unresolved, bigrams = _find_unresolved_bigrams(
            words, hashes, positions, class_ids
        )
        token_bounds = words.bounds + np.arange(len(words.bounds))
        unresolved_bounds = np.searchsorted(np.flatnonzero(is_unresolved), token_bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": segment_sums((positions >= 0).astype(np.int64), words.bounds)
                + (n_end_tokens > 0),
                "log_counts": segment_sums(lexicon.log_counts[positions], words.bounds)
                + np.log10(n_end_tokens + 1),
                "log_classes": segment_sums(
                    np.where(
                        is_unresolved, 0, log_steps[np.roll(class_ids, 1), class_ids]
                    ),
                    token_bounds,
                ),
                "open_bigrams": to_list_array(
                    bigrams.to_struct_array(), unresolved_bounds
                ),
            }
        )
