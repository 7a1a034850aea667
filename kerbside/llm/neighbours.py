"""Approximate nearest-neighbour search by cosine similarity, using shifted Hilbert curves.

Follows Liao, Lopez and Leutenegger (2001). Vectors and queries are range-sorted along several curves. Each query is
scored exactly against the vectors within a window of its position on each curve, and the results are merged. The
required window size depends on the data, so it is estimated: a bounded sample of the queries is searched by brute
force, and the window is made just wide enough to reach the target recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from kerbside.llm.arrays import from_list_array, iter_key_runs, to_list_array
from kerbside.llm.frames import broadcast_object, with_exclusive_prefix_sum
from kerbside.llm.hilbert import curve_keys
from kerbside.sources.scratch import spool

PAGE_KEY = ("width", "curve", "page")
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CurveSearch:
    """Top-``k`` search over ``n_curves`` curves, targeting ``recall`` as measured on ``sample_queries`` queries.

    Each task buffers ``page_rows`` consecutive vectors of a curve at a time. The page size does not affect results.
    """

    k: int = 5
    n_curves: int = 16
    recall: float = 0.97
    sample_queries: int = 256
    page_rows: int = 1024
    seed: int = 0

    def neighbours(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the cosine similarity
        in double precision, with ties broken by the smaller id. A query never matches its own id or vectors of a
        different dimension. Rows are dropped if their id is null or their vector is null, zero, or has a null or
        non-finite component. Duplicate ids are deduplicated, keeping the smallest vector.
        """
        points = spool(
            self._without_spare_copies(_filter_valid_vectors(vectors))
            .withColumn("is_query", lit(False))
            .unionByName(
                _filter_valid_vectors(queries).withColumn("is_query", lit(True))
            )
        )
        positions = self._place(points)
        return self._best(
            self._scan_windows(
                points, positions, self._measure_window(points, positions)
            )
        )

    def _without_spare_copies(self, vectors: DataFrame) -> DataFrame:
        """Keep the first ``k + 1`` duplicates of a vector; the rest cannot rank and would only crowd the windows."""
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        return (
            vectors.withColumn("copy", row_number)
            .filter(col("copy") <= self.k + 1)
            .drop("copy")
        )

    def _place(self, points: DataFrame) -> DataFrame:
        """Compute ``places`` for each point: the number of same-dimension vectors preceding it on each curve."""
        keyed = spool(
            points.mapInArrow(
                partial(_compute_curve_keys, self.n_curves, self.seed),
                "vec_id long, is_query boolean, width int, keys array<long>",
            )
        ).select(
            "vec_id", "is_query", "width", posexplode("keys").alias("curve", "key")
        )
        ranked = with_exclusive_prefix_sum(
            keyed,
            ["width", "curve"],
            ["key", "vec_id", "is_query"],
            ~col("is_query"),
            "place",
        )
        by_curve = sort_array(collect_list(struct("curve", "place")))
        return spool(
            ranked.groupBy("vec_id", "is_query", "width").agg(
                by_curve["place"].alias("places")
            )
        )

    def _measure_window(self, points: DataFrame, positions: DataFrame) -> int:
        sample = (
            points.filter("is_query")
            .orderBy(xxhash64(lit(self.seed), "vec_id"))
            .limit(self.sample_queries)
        )
        sample_bc = broadcast_object(points.sparkSession, sample.toArrow())
        ground_truth = self._best(
            points.filter("NOT is_query").mapInArrow(
                partial(_search_brute_force, sample_bc, self.k), NEIGHBOUR_SCHEMA
            )
        )
        join_sides = [
            positions.filter(col("is_query") == is_query).selectExpr(
                f"vec_id AS {key}", f"places AS {alias}"
            )
            for is_query, key, alias in (
                (True, "query_id", "here"),
                (False, "vec_id", "there"),
            )
        ]
        # Safe to broadcast and collect: there are at most ``sample_queries * k`` pairs.
        pairs = join_sides[1].join(
            broadcast(join_sides[0].join(broadcast(ground_truth), "query_id")), "vec_id"
        )
        gaps = sorted(
            gap
            for (gap,) in pairs.selectExpr(
                "array_min(zip_with(here, there, (a, b) -> abs(a - b)))"
            ).collect()
        )
        return max(
            self.k + 2, gaps[math.ceil(self.recall * len(gaps)) - 1] if gaps else 0
        )

    def _scan_windows(
        self, points: DataFrame, positions: DataFrame, window: int
    ) -> DataFrame:
        radius = f"IF(is_query, {window}L, 0)"
        pages = f"sequence(greatest(place - {radius}, 0) DIV {self.page_rows}, (place + {radius}) DIV {self.page_rows})"
        return (
            points.join(positions, ["vec_id", "is_query"])
            .select(
                "vec_id",
                "is_query",
                "width",
                "embedding",
                posexplode("places").alias("curve", "place"),
            )
            .withColumn("page", explode(expr(pages)))
            .repartition(*PAGE_KEY)
            .sortWithinPartitions(*PAGE_KEY, "is_query")
            .mapInArrow(partial(_search_pages, window, self.k), NEIGHBOUR_SCHEMA)
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        # Rows of equal rank are duplicates. Filtering before distinct() lets each task keep only its local top k.
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= self.k).distinct()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> dict[int, pa.RecordBatch | pa.Table]:
    dims = np.diff(from_list_array(rows["embedding"])[1])
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _units(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = (
        from_list_array(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _find_top_k(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int, mask: np.ndarray | bool
) -> pa.RecordBatch:
    """Return the ``k`` most similar vectors for each query, among those allowed by ``mask``."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    unit_queries = _units(queries)
    unit_vectors = _units(vectors)
    approx_scores = np.where(
        mask & (query_ids[:, None] != vec_ids), unit_queries @ unit_vectors.T, -np.inf
    )
    kth_score = np.partition(approx_scores, -min(k, len(vec_ids)), axis=1)[
        :, -min(k, len(vec_ids)), None
    ]
    rows, columns = np.nonzero(approx_scores > np.maximum(kth_score, -2) - 1e-9)
    # Matmul rounding depends on position. Rescore pairwise so identical vectors score the same in every task.
    scores = (unit_queries[rows] * unit_vectors[columns]).sum(axis=1)
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vec_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _compute_curve_keys(
    n_curves: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for dim, rows in (
        group for batch in batches for group in _group_by_dimension(batch).items()
    ):
        keys = curve_keys(_units(rows), n_curves, seed)
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "is_query": rows["is_query"],
                "width": np.full(len(rows), dim, np.int32),
                "keys": to_list_array(
                    keys.ravel(), np.arange(len(rows) + 1) * n_curves
                ),
            }
        )


def _search_brute_force(
    sample: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries_by_dim = _group_by_dimension(sample.value)
    for dim, rows in (
        group for batch in batches for group in _group_by_dimension(batch).items()
    ):
        if dim in queries_by_dim:
            yield _find_top_k(queries_by_dim[dim], rows, k, True)


def _search_pages(
    window: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each page's vectors, which are sorted first, then stream any number of queries against them."""
    current_page, vector_batches = None, []
    for (*page, is_query), batch in iter_key_runs(batches, [*PAGE_KEY, "is_query"]):
        if page != current_page:
            current_page, vector_batches = page, []
        if not is_query:
            vector_batches.append(batch)
        elif vector_batches:
            vectors = pa.concat_batches(vector_batches)
            for queries in (
                batch.slice(start, QUERY_BATCH_SIZE)
                for start in range(0, len(batch), QUERY_BATCH_SIZE)
            ):
                curve_distances = np.abs(
                    queries["place"].to_numpy()[:, None] - vectors["place"].to_numpy()
                )
                yield _find_top_k(queries, vectors, k, curve_distances <= window)
