"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets.
2. Apply prefix filtering: emit each set's prefix, rare shingles first, and prune sets with too little overlap.
3. Group posting lists whose first sets are neighbours of the same set into a *bundle*. Near-duplicates appear in
   many lists but few bundles, so a text is shuffled once per bundle rather than once per shingle.
4. Split each bundle into blocks of bounded size, and join each pair of blocks, a *tile*, in one task using
   :mod:`kerbside.llm.set_skipping`. A tile returns link counts and a spanning forest, never the pairs.

Counting links requires every tile of a bundle. Computing only the components skips tiles whose sets are already
connected, so the cost of a large near-duplicate cluster is roughly linear in its size. No step introduces false
negatives. Shingles are compared by 58-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from kerbside.llm.arrays import (
    from_list_array,
    iter_key_groups,
    concat_ranges,
    segment_ids,
)
from kerbside.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    look_up,
    collect_most_frequent,
    broadcast_object,
)
from kerbside.llm.set_skipping import prefix_length, find_similar_sets
from kerbside.llm.shingles import FIRST_COMMON_TOKEN, Shingler, TokenSets
from kerbside.llm.words import iter_text_chunks
from kerbside.operators.components import connected_components
from kerbside.operators.salting import salted_join
from kerbside.sources.scratch import spool

SET_KEY_COLUMNS = ("size", "check_a", "check_b")
TILE_KEY_COLUMNS = ("bundle", "low_block", "high_block")
# Prefixes are extended by one token per LOOKAHEAD tokens, which raises the required overlap by the same amount.
LOOKAHEAD = 4
# Minimum document frequency within a single text chunk for a shingle to count as common.
MIN_CHUNK_FREQUENCY = 3

TileJoin = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``percent``.

    The other fields limit memory use without affecting results: a block holds about ``block_sets`` sets or
    ``block_shingles`` shingles, and up to ``common_shingles`` frequent shingles are broadcast so they sort last.
    """

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 1024
    block_shingles: int = 1_000_000
    common_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other documents
        linked directly. Null or blank texts have no shingles or links. Rows with the same id count as one document,
        represented by their smallest set; rows with a null id are dropped. Other columns are ignored.
        """
        members, bundled, join_tiles = self._prepare(docs)
        forests = join_tiles(bundled, lit(True))
        link_counts = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        return _join_to_members(
            members, spool(_merge_components(forests).join(link_counts, "set_id"))
        ).selectExpr(
            "doc_id",
            "CAST(size AS long) AS n_shingles",
            "coalesce(component_id, set_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per component, with its smallest ``doc_id``. Rows with a null id are all kept."""
        members, bundled, join_tiles = self._prepare(docs)
        duplicate_ids = broadcast_if_small(
            _join_to_members(members, self._connect(bundled, join_tiles))
            .selectExpr(
                "doc_id", "n_rows", "doc_id = coalesce(component_id, set_id) AS stays"
            )
            .filter("NOT stays OR n_rows > 1")
        )
        deduplicated = docs.join(
            duplicate_ids.filter("stays"), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        return (
            docs.join(duplicate_ids, "doc_id", "left_anti")
            .unionByName(deduplicated)
            .to(docs.schema)
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, TileJoin]:
        """Return the document-to-set mapping, the set-to-bundle mapping and the tile join function."""
        texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
        members = self._fold_equal_sets(texts)
        shingler = broadcast_object(docs.sparkSession, self._order_shingles(texts))
        duplicate_ids = broadcast_if_small(
            members.filter("doc_id <> set_id").select("doc_id")
        )
        postings = texts.join(duplicate_ids, "doc_id", "left_anti").mapInArrow(
            partial(_emit_prefix_tokens, shingler, self.percent),
            "token long, doc_id long, size int, in_prefix boolean",
        )
        bundled = spool(
            self._bundle(self._screen(postings)).join(
                members.filter("doc_id = set_id"), ["doc_id", "size"]
            )
        )
        candidates = texts.join(
            broadcast_if_small(bundled.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        return (
            members,
            bundled,
            partial(
                self._join_tiles, candidates.repartition("doc_id").distinct(), shingler
            ),
        )

    def _connect(self, bundled: DataFrame, join_tiles: TileJoin) -> DataFrame:
        """Compute components only: join one block with its whole bundle, then join the sets still unconnected."""
        large_bundles = (
            bundled.groupBy("bundle")
            .agg(self._n_blocks(lit(True)).alias("n_blocks"))
            .filter("n_blocks > 1")
        )
        bundled = look_up(bundled, large_bundles, ["bundle"], "left")
        in_first_block = expr(
            "n_blocks IS NULL OR pmod(xxhash64(doc_id), n_blocks) = 0"
        )
        components = spool(_merge_components(join_tiles(bundled, in_first_block)))
        remaining = spool(
            bundled.filter(~in_first_block).join(components, "set_id", "left")
        )
        if remaining.isEmpty():
            return components

        sizes = (
            remaining.filter("component_id IS NOT NULL")
            .groupBy("bundle", "component_id")
            .count()
        )
        largest = sizes.groupBy("bundle").agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest")
        )
        outside_largest = expr("component_id IS NULL OR component_id <> largest")
        forests = join_tiles(
            look_up(remaining, largest, ["bundle"], "left"), outside_largest
        )
        return spool(
            _merge_components(forests.select("set_id", "root").union(components))
        )

    def _fold_equal_sets(self, texts: DataFrame) -> DataFrame:
        """Label documents with identical sets with their smallest id (``set_id``) and their count (``copies``)."""
        fingerprints = spool(
            texts.mapInArrow(
                partial(_fingerprint_sets, Shingler(self.shingle_words)),
                "doc_id long, size int, check_a long, check_b long",
            )
            .groupBy("doc_id")
            .agg(
                F.min(struct(*SET_KEY_COLUMNS)).alias("set"), count("*").alias("n_rows")
            )
            .select("doc_id", "set.*", "n_rows")
        )
        duplicate_sets = (
            fingerprints.filter("size > 0")
            .groupBy(*SET_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        return spool(
            look_up(
                fingerprints, duplicate_sets, list(SET_KEY_COLUMNS), "left"
            ).withColumns(
                {
                    "set_id": coalesce("set_id", "doc_id"),
                    "copies": coalesce("copies", lit(1)),
                }
            )
        )

    def _order_shingles(self, texts: DataFrame) -> Shingler:
        counts = spool(
            texts.select("text")
            .mapInArrow(
                partial(_count_common_tokens, Shingler(self.shingle_words)),
                "token long, count long",
            )
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        return Shingler(
            self.shingle_words, collect_most_frequent(counts, self.common_shingles)
        )

    def _with_partner(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose list has another set of compatible size; ``opens`` flags the start of each such run.

        Posting lists of common shingles are unbounded, so they are not grouped and always pass this length filter.
        """
        window = _posting_list_window()
        size = col("size").cast("long")
        prev_in_range = lag(size, default=0).over(window) * 100 >= size * self.percent
        next_in_range = size * 100 >= lead(size).over(window) * self.percent
        flagged = postings.withColumns(
            {
                "opens": ~prev_in_range,
                "passes": prev_in_range | next_in_range | _is_common(),
            }
        )
        return flagged.filter("passes").drop("passes")

    def _screen(self, postings: DataFrame) -> DataFrame:
        """Return the shared prefix postings of sets whose extended prefix has enough overlap for a possible link."""
        min_overlap = f"((size * {self.percent}L + 99) DIV 100)"
        min_lookahead = (
            f"({min_overlap} * {100 - self.percent} DIV 100 + 1) DIV {LOOKAHEAD} + 1"
        )
        return spool(
            self._with_partner(postings)
            .groupBy("doc_id", "size")
            .agg(
                count("*").alias("n_shared"),
                collect_set(expr("IF(in_prefix, token, NULL)")).alias("tokens"),
            )
            .filter(f"n_shared >= least({min_overlap}, {min_lookahead} + 1)")
        ).select("doc_id", "size", explode("tokens").alias("token"))

    def _bundle(self, postings: DataFrame) -> DataFrame:
        """Return one row per set and bundle; ``owned`` holds the set's tokens whose posting lists are in the bundle."""
        member = struct("size", "doc_id")
        running_window = _posting_list_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_head = last(when(col("opens"), member), ignorenulls=True).over(
            running_window
        )
        rare = (
            self._with_partner(postings.filter(~_is_common()))
            .withColumn("opener", run_head)
            .drop("opens")
        )
        common = postings.filter(_is_common())
        # Safe to broadcast: at most ``common_shingles`` rows.
        list_heads = common.groupBy("token").agg(F.min(member).alias("opener"))
        tokens_by_head = spool(
            rare.unionByName(common.join(broadcast(list_heads), "token"))
            .groupBy("opener", "doc_id", "size")
            .agg(collect_list("token").alias("tokens"))
        )
        bundle_ids = tokens_by_head.groupBy("size", "doc_id").agg(
            F.min("opener")["doc_id"].alias("bundle")
        )
        return (
            look_up(
                tokens_by_head,
                bundle_ids.select(member.alias("opener"), "bundle"),
                ["opener"],
            )
            .groupBy("bundle", "doc_id", "size")
            .agg(sort_array(flatten(collect_list("tokens"))).alias("owned"))
        )

    def _n_blocks(self, condition: Column) -> Column:
        n_shingles = F.sum(when(condition, col("size")))
        return ceil(
            greatest(
                count_if(condition) / self.block_sets, n_shingles / self.block_shingles
            )
        ).cast("int")

    def _join_tiles(
        self,
        texts: DataFrame,
        shingler: Broadcast,
        bundled: DataFrame,
        is_pivot: Column,
    ) -> DataFrame:
        """Join the sets matching ``is_pivot`` with every set in their bundle. Pivot sets occupy the first blocks."""
        block_counts = self._n_blocks(is_pivot).alias("n_first"), self._n_blocks(
            ~is_pivot
        ).alias("n_other")
        bundle_stats = bundled.groupBy("bundle").agg(
            count("*").alias("n_sets"), *block_counts
        )
        id_hash = F.hash("doc_id")
        n_first = col("n_first")
        n_other = col("n_other")
        return spool(
            look_up(
                bundled, bundle_stats.filter("n_sets > 1 AND n_first > 0"), ["bundle"]
            )
            .join(texts, "doc_id")
            .withColumn(
                "block",
                when(is_pivot, pmod(id_hash, n_first)).otherwise(
                    n_first + pmod(id_hash, n_other)
                ),
            )
            .withColumn(
                "other",
                explode(sequence(lit(0), n_first + is_pivot.cast("int") * n_other - 1)),
            )
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
            .select(
                *TILE_KEY_COLUMNS,
                "block",
                "doc_id",
                "copies",
                "check_a",
                "owned",
                "text",
            )
            .repartition(*TILE_KEY_COLUMNS)
            .sortWithinPartitions(*TILE_KEY_COLUMNS)
            .mapInArrow(
                partial(_link_tiles, shingler, self.percent),
                "set_id long, root long, n_links long",
            )
        )


def _is_common() -> Column:
    return col("token") >= FIRST_COMMON_TOKEN


def _posting_list_window() -> Window:
    return Window.partitionBy("token", when(_is_common(), col("doc_id"))).orderBy(
        "size", "doc_id"
    )


def _merge_components(forests: DataFrame) -> DataFrame:
    """Merge the per-tile spanning forests, labelling each ``set_id`` with the smallest id in its component."""
    labels = spool(
        connected_components(
            forests.filter("set_id <> root").selectExpr("set_id AS a", "root AS b")
        )
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return look_up(labels, min_ids, ["component"], spread_by="node").selectExpr(
        "node AS set_id", "component_id"
    )


def _join_to_members(members: DataFrame, set_results: DataFrame) -> DataFrame:
    """Join per-set results back to their documents. Only duplicated sets can be hot keys."""
    return salted_join(
        members,
        set_results,
        ["set_id"],
        ["doc_id"],
        "left",
        weight=when(col("copies") > 1, 1),
    )


def _fingerprint_sets(
    shingler: Shingler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingler.sets(chunk["text"])
        yield pa.record_batch(
            [chunk["doc_id"], sets.sizes.astype(np.int32), *sets.fingerprints().T],
            ["doc_id", *SET_KEY_COLUMNS],
        )


def _count_common_tokens(
    shingler: Shingler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens, counts = np.unique(
            shingler.sets(chunk["text"]).tokens, return_counts=True
        )
        is_common = counts >= MIN_CHUNK_FREQUENCY
        yield pa.record_batch({"token": tokens[is_common], "count": counts[is_common]})


def _emit_prefix_tokens(
    shingler: Broadcast, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingler.value.sets(chunk["text"])
        prefix_lengths = prefix_length(sets.sizes, percent)
        extended_lengths = np.minimum(
            prefix_lengths + prefix_lengths // LOOKAHEAD + 1, sets.sizes
        )
        row_indices = segment_ids(extended_lengths)
        positions = concat_ranges(0, extended_lengths)
        yield pa.record_batch(
            {
                "token": sets.tokens[sets.bounds[row_indices] + positions],
                "doc_id": chunk["doc_id"].to_numpy()[row_indices],
                "size": sets.sizes.astype(np.int32)[row_indices],
                "in_prefix": positions < prefix_lengths[row_indices],
            }
        )


def _link_tiles(
    shingler: Broadcast, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield the number of linked documents and its root in the tile's forest."""
    for (_, low_block, high_block), tile in iter_key_groups(batches, TILE_KEY_COLUMNS):
        ids, blocks, copies, checksums = (
            tile[name].to_numpy() for name in ("doc_id", "block", "copies", "check_a")
        )
        sets = shingler.value.sets(tile["text"])
        # If an id has several texts, keep one whose fingerprint matches the set chosen for that id.
        rows = np.flatnonzero(sets.fingerprints()[:, 0] == checksums)
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
        probes = rows[blocks[rows] == high_block]
        indexed = rows[blocks[rows] == low_block]
        if not (len(probes) and len(indexed)):
            continue
        n_links = np.zeros(len(tile), np.int64)
        roots = ids.copy()
        for probe, matches in find_similar_sets(
            sets, probes, indexed, TokenSets(*from_list_array(tile["owned"])), percent
        ):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            min_root, *other_roots = np.unique(np.append(roots[matches], roots[probe]))
            for root in other_roots:
                roots[roots == root] = min_root
        has_links = n_links > 0
        if has_links.any():
            yield pa.record_batch(
                {
                    "set_id": ids[has_links],
                    "root": roots[has_links],
                    "n_links": n_links[has_links],
                }
            )
