"""Toxicity scoring with a factorization machine over hashed term features.

In addition to per-term weights, the model learns pairwise interactions, such as an insult paired with a group name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from kerbside.llm.arrays import from_list_array, segment_ids
from kerbside.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from kerbside.llm.frames import select_id_and_text, broadcast_object
from kerbside.llm.words import (
    tokenize_alphanumeric,
    compute_chunk_spans,
    iter_text_chunks,
)
from kerbside.sources.scratch import spool

TERM_BITS = 22
# Word prefixes of these byte lengths are also used as terms, so the model generalizes across inflected forms.
STEM_BYTES = (4, 6, 8)
THRESHOLD = 0.5
MODEL_SCHEMA = (
    "known array<long>, bias double, weights array<float>, factors array<float>"
)


def hash_terms(texts: pa.Array) -> SparseRows:
    """Hash all words and word prefixes of each text into sparse features, weighted by ``log1p`` of the term count."""
    tokens = tokenize_alphanumeric(texts)
    row_keys = segment_ids(tokens.counts) << TERM_BITS
    term_groups = [
        (tokens.hashes(), slice(None)),
        *((tokens.beginnings(n), tokens.lengths >= n) for n in STEM_BYTES),
    ]
    keys = [
        (row_keys + (hashes >> np.uint64(64 - TERM_BITS)).view(np.int64))[mask]
        for hashes, mask in term_groups
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << TERM_BITS)
    return SparseRows(
        (keys & (1 << TERM_BITS) - 1).astype(np.int32),
        np.log1p(counts.astype(np.float32)),
        row_offsets,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Scores depend only on the text; null or wordless text gets the bias-only score."""

    machine: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 16_000,
        max_bytes: int = 30_000_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the ``docs`` that have a ``(doc_id, toxic)`` row in ``labels``.

        Documents are sampled in ID hash order, up to ``max_examples`` documents or ``max_bytes`` of text, and
        training runs in a single task. Null IDs and null labels are ignored, rows are deduplicated, and an ID with
        conflicting labels is treated as toxic. If there are no toxic examples, every score is below 0.5.
        """
        sampled_labels = (
            labels.select(
                col("doc_id").cast("long"),
                (col("toxic").cast("int") > 0).alias("toxic"),
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("lot", xxhash64(lit(training.seed), "doc_id"))
            .join(select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi")
            .orderBy("lot")
            .limit(max_examples)
        )
        examples = spool(
            select_id_and_text(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .select("lot", "toxic", "text")
            .distinct()
            .withColumn("lot", xxhash64("lot", "text"))
        )
        sample, n_bytes = _sample_within_budget(examples, max_bytes)
        if not n_bytes:
            return cls(
                broadcast_object(
                    docs.sparkSession,
                    FactorizationMachine.fit([], 1 << TERM_BITS, training),
                )
            )
        params = (
            sample.repartition(1)
            .sortWithinPartitions("lot")
            .mapInArrow(partial(_fit, n_bytes, training), MODEL_SCHEMA)
            .toArrow()
        )
        feature_ids, weights, factors = (
            from_list_array(params[name])[0] for name in ("known", "weights", "factors")
        )
        factors = factors.reshape(training.rank, len(feature_ids))
        model = FactorizationMachine(
            1 << TERM_BITS, feature_ids, params["bias"][0].as_py(), weights, factors
        )
        return cls(broadcast_object(docs.sparkSession, model))

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""
        broadcast_model = self.machine

        def probabilities(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                hash_terms(texts.slice(*span)) for span in compute_chunk_spans(texts)
            )
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.probabilities(chunk)
                        for chunk in feature_chunks
                    ]
                )
            )

        return arrow_udf(probabilities, "double")(text.cast("string"))

    def scores(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row, keeping duplicates."""
        scored_docs = docs.select("doc_id", self.score(col("text")).alias("score"))
        return scored_docs.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.score(col("text")) < threshold)


def _sample_within_budget(examples: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Take examples in sampling hash (``lot``) order up to ``max_bytes``; return them and their total size in bytes."""
    sizes = (
        examples.selectExpr("lot", "coalesce(octet_length(text), 0) AS size")
        .toArrow()
        .sort_by("lot")
    )
    cumulative_bytes = np.cumsum(sizes["size"].to_numpy(), dtype=np.int64)
    if not (n_sampled := int(np.searchsorted(cumulative_bytes, max_bytes, "right"))):
        return examples.limit(0), 0
    return examples.filter(col("lot") <= sizes["lot"][n_sampled - 1].as_py()), int(
        cumulative_bytes[n_sampled - 1]
    )


def _fit(
    n_bytes: int, training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minibatches = iter_text_chunks(batches, n_bytes // training.steps_per_epoch + 1)
    train_data = (
        (hash_terms(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False))
        for batch in minibatches
    )
    model = FactorizationMachine.fit(train_data, 1 << TERM_BITS, training)
    yield pa.record_batch(
        {
            "known": [model.known],
            "bias": [model.bias],
            "weights": [model.weights],
            "factors": [model.factors.ravel()],
        }
    )
