"""A factorization machine for binary classification (Rendle, ICDM 2010) on sparse hashed term features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from kerbside.llm.arrays import segment_ids, segment_sums


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def renumbered(self, index_map: np.ndarray) -> SparseRows:
        """Remap term indices through ``index_map``, dropping terms that map to a negative index."""
        terms = index_map[self.terms]
        valid_indices = np.flatnonzero(terms >= 0)
        return SparseRows(
            terms[valid_indices],
            self.values[valid_indices],
            np.searchsorted(valid_indices, self.bounds),
        )

    def unit_values(self) -> np.ndarray:
        return self.values / np.sqrt(
            segment_sums(self.values**2, self.bounds)
        ).repeat(np.diff(self.bounds))


Batch = tuple[SparseRows, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """AdaGrad settings. ``sparsity`` is an L1 penalty on weights and ``shrinkage`` an L2 penalty on factors."""

    rank: int = 4
    epochs: int = 12
    steps_per_epoch: int = 16
    weight_rate: float = 0.5
    factor_rate: float = 0.1
    sparsity: float = 1.0
    shrinkage: float = 2.0
    seed: int = 0


@dataclass
class FactorizationMachine:
    """A binary classifier with log-odds ``bias + sum(w_i x_i) + sum over pairs of <v_i, v_j> z_i z_j``.

    ``z`` is the L2-normalised ``x``, which stops pairwise interactions from dominating on long texts. ``weights`` and
    ``factors`` cover only the vocabulary, ``known``, a subset of the ``n_terms`` hashed terms.
    """

    n_terms: int
    known: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def numbers(self) -> np.ndarray:
        """The vocabulary index of each hashed term, or -1 if it is out of vocabulary."""
        index_map = np.full(self.n_terms, -1, np.int32)
        index_map[self.known] = np.arange(len(self.known))
        return index_map

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows.renumbered(self.numbers))[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the log-odds gradient with respect to each factor, per term of each row."""
        log_odds = self.bias + segment_sums(
            self.weights[rows.terms] * rows.values, rows.bounds
        ).astype(np.float64)
        unit_values = rows.unit_values()
        row_lengths = np.diff(rows.bounds)
        logit_grads = np.empty((len(self.factors), len(unit_values)), np.float32)
        for logit_grad, factor in zip(logit_grads, self.factors, strict=True):
            products = factor[rows.terms] * unit_values
            row_sums = segment_sums(products, rows.bounds)
            log_odds += (row_sums**2 - segment_sums(products**2, rows.bounds)) / 2
            logit_grad[:] = (row_sums.repeat(row_lengths) - products) * unit_values
        return (1 + np.tanh(log_odds / 2)) / 2, logit_grads

    @classmethod
    def fit(
        cls, batches: Iterable[Batch], n_terms: int, config: TrainingConfig
    ) -> FactorizationMachine:
        """Minimise the regularised log loss over terms that occur in at least two rows, taking one step per batch.

        Terms correlated with one class get a smaller L1 penalty, as in Wang and Manning's naive-Bayes scaling
        (ACL 2012). If either class is missing, only the bias is fitted; empty input gives a probability of 1/3.
        """
        batches, doc_freq = list(batches), np.zeros(n_terms, np.int32)
        n_rows = sum(len(labels) for _, labels in batches)
        n_positive = sum(labels.sum() for _, labels in batches)
        for rows, _ in batches:
            np.add.at(doc_freq, rows.terms, np.int32(1))
        vocab = np.flatnonzero((doc_freq >= 2) & (0 < n_positive < n_rows))
        doc_freq = doc_freq[vocab]
        prior = (n_positive + 1) / (n_rows + 3)
        factors = (
            np.random.default_rng(config.seed)
            .normal(0, 0.05, (config.rank, len(vocab)))
            .astype(np.float32)
        )
        model = cls(
            n_terms,
            vocab,
            float(np.log(prior / (1 - prior))),
            np.zeros(len(vocab), np.float32),
            factors,
        )

        positive_freq = np.zeros(len(vocab))
        for i, (rows, labels) in enumerate(batches):
            rows = rows.renumbered(model.numbers)
            positive_freq += np.bincount(
                rows.terms, labels.repeat(np.diff(rows.bounds)), len(vocab)
            )
            batches[i] = rows, labels
        if len(vocab):
            log_count_ratio = np.log(
                (positive_freq / prior + 1)
                / ((doc_freq - positive_freq) / (1 - prior) + 1)
            )
            model._descend(batches, np.abs(log_count_ratio), config)
        return model

    def _descend(
        self, batches: list[Batch], scales: np.ndarray, config: TrainingConfig
    ) -> None:
        vocab_size = len(self.weights)
        n_steps = len(batches)
        bias_accum = 1.0
        weight_accum = np.ones(vocab_size)
        factor_accums = np.full(self.factors.shape, 0.01)
        for rows, labels in batches * config.epochs:
            probabilities, logit_grads = self._forward(rows)
            errors = probabilities - labels
            term_errors = errors[segment_ids(np.diff(rows.bounds))]

            bias_accum += errors.sum() ** 2
            self.bias -= float(errors.sum() / np.sqrt(bias_accum))

            gradient = np.bincount(rows.terms, term_errors * rows.values, vocab_size)
            weight_accum += (gradient * scales) ** 2
            rates = config.weight_rate * scales / np.sqrt(weight_accum)
            updated = self.weights - rates * scales * gradient
            self.weights[:] = np.sign(updated) * np.maximum(
                np.abs(updated) - rates * config.sparsity / n_steps, 0
            )

            for factor, logit_grad, factor_accum in zip(
                self.factors, logit_grads, factor_accums, strict=True
            ):
                gradient = np.bincount(rows.terms, term_errors * logit_grad, vocab_size)
                factor_accum += gradient**2
                rates = config.factor_rate / np.sqrt(factor_accum)
                factor[:] = (factor - rates * gradient) / (
                    1 + rates * config.shrinkage / n_steps
                )
