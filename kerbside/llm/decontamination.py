"""Find and drop documents that contain an exact or near-duplicate copy of a benchmark item.

The corpus is only scanned, never shuffled: each task looks up its texts in a broadcast index of the items
(:mod:`kerbside.llm.cgk`). A benchmark too large for one index is split into blocks, with one corpus scan per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from kerbside.llm.cgk import BenchmarkIndex
from kerbside.llm.frames import broadcast_if_small, select_id_and_text, broadcast_object
from kerbside.llm.words import iter_text_chunks
from kerbside.operators.joins import union_all
from kerbside.sources.scratch import spool

LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, edits long, first_word long, n_words long"
SEARCH_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Decontaminator:
    """Detect leaks: passages whose word-level edit distance to an item is at most ``edit_share`` times its length.

    Case and punctuation are ignored. Every reported leak is verified exactly and exact copies are always found.
    Hash tables are added until the target ``recall`` is reached on synthetic copies with the maximum number of edits.
    Each index covers about ``block_bytes`` of benchmark text.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    block_bytes: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 1 / 3 and 0 < self.recall < 1):
            raise ValueError(
                "the share of edits must be from 0 to a third, and the recall between 0 and 1"
            )

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item. ``benchmark`` must have ``(item_id, text)`` columns.

        ``edits``, ``first_word`` (zero-based) and ``n_words`` describe the closest passage, with ties broken by earliest
        position. Texts and items that are null or have no words never match. Null ids are preserved, duplicate rows
        are reported once, and other columns are ignored.
        """
        best_match = F.min(struct("edits", "first_word", "n_words")).alias("closest")
        matches = (
            self._search(docs, benchmark).groupBy("doc_id", "item_id").agg(best_match)
        )
        return matches.select("doc_id", "item_id", "closest.*")

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows whose text leaks a benchmark item, preserving all columns."""
        contaminated = broadcast_if_small(
            self._search(docs, benchmark).select("doc_id", "text_hash").distinct()
        )
        same_id = docs["doc_id"].cast("long").eqNullSafe(contaminated["doc_id"])
        return docs.join(
            contaminated,
            same_id & (xxhash64(docs["text"]) == contaminated["text_hash"]),
            "left_anti",
        )

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
        block_matches = []
        for items in self._blocks(benchmark):
            index = BenchmarkIndex(
                items["text"].combine_chunks(), self.edit_share, self.recall, self.seed
            )
            index_broadcast = broadcast_object(
                docs.sparkSession, (index, items["item_id"].combine_chunks())
            )
            block_matches.append(
                spool(
                    texts.mapInArrow(partial(_find_leaks, index_broadcast), LEAK_SCHEMA)
                )
            )
            index_broadcast.unpersist()
        return union_all(block_matches)

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        items = benchmark.select(
            col("item_id").cast("long"), col("text").cast("string")
        ).distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / self.block_bytes
        )
        for block in range(n_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            )
            yield block_items.toArrow().sort_by(
                [("text", "ascending"), ("item_id", "ascending")]
            )


def _find_leaks(
    sent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, item_ids = sent.value
    for chunk in iter_text_chunks(batches, SEARCH_CHUNK_BYTES):
        row_indices, item_indices, edits, first_word, n_words = np.ascontiguousarray(
            index.search(chunk["text"]).T
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": chunk["text_hash"].take(row_indices),
                "item_id": item_ids.take(item_indices),
                "edits": edits,
                "first_word": first_word,
                "n_words": n_words,
            }
        )
