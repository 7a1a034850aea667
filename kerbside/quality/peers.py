"""Compare the polls for one stop and time span without materializing every pair.

Polls close in time usually report the same queue, so each poll is compared once with each distinct nearby queue.
Prefix sums over that queue's polls give the number within the comparison window and their total time distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from kerbside.models.tracking import ETAS, SHIFTS

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUM_COLUMNS = (
    "n_compared",
    "apart",
    "sixfold_difference",
    "n_disagreeing",
    "n_with_first_bus",
    "n_overdue",
)
TOTALS_SCHEMA = f"collector_id bigint, {', '.join(f'{name} double' for name in SUM_COLUMNS)}, peers map<bigint, binary>"
# Bitmap size used by ``bitmap_or_agg``.
BITMAP_BITS = 32_768
# Approximate number of poll-to-queue comparisons held in memory at once.
COMPARISONS_PER_BATCH = 50_000


def _compute_scaled_costs(
    earlier_etas: np.ndarray, later_etas: np.ndarray
) -> np.ndarray:
    """Return the mean drift per shift, scaled by 6 to keep it integral, or NaN where no ETAs are comparable."""
    costs = np.full((len(SHIFTS), earlier_etas.shape[1]), np.nan)
    for shift in SHIFTS:
        drifts = np.abs(later_etas[: len(ETAS) - shift] - earlier_etas[shift:])
        n_pairs = np.isfinite(drifts).sum(0)
        np.divide(
            6 * np.nansum(drifts, 0), n_pairs, out=costs[shift], where=n_pairs > 0
        )
    return costs


class PollTimeline:
    """Index for comparing polls within a group. Input must be time-sorted; ``listed`` orders poll indices by queue."""

    def __init__(
        self,
        group_ids: np.ndarray,
        poll_times: np.ndarray,
        etas: np.ndarray,
        max_gap: int,
        due_margin: int,
    ):
        order = np.argsort(group_ids, kind="stable")
        n_polls = len(poll_times)
        self.place = np.argsort(order)
        self.at = poll_times[order]
        self.etas = etas[:, order]
        sort_key = (
            group_ids[order] * (poll_times.max() // max_gap + 3) * max_gap + self.at
        )

        # A shift becomes valid for later polls once every bus it drops is due, unless one was already overdue.
        not_overdue = np.logical_and.accumulate(
            ~(self.etas[:-1] < self.at - due_margin)
        )
        self.opens = np.where(
            not_overdue,
            np.maximum.accumulate(np.fmax(self.etas[:-1] - due_margin, self.at)),
            np.inf,
        )
        valid_from = np.searchsorted(
            sort_key,
            sort_key + np.minimum(self.opens - self.at, max_gap + 1).astype(np.int64),
        )
        positions = np.arange(n_polls)
        window_start, window_end = np.searchsorted(
            sort_key, [sort_key - max_gap, sort_key + max_gap + 1]
        )
        self.cuts = np.vstack(
            [
                window_start,
                positions,
                positions + 1,
                np.maximum(valid_from, positions + 1),
                window_end,
            ]
        )

        signatures = np.vstack(
            [
                sort_key // max_gap,
                not_overdue.sum(0),
                np.nan_to_num(self.etas, nan=np.inf),
            ]
        )
        queue_order = np.lexsort(signatures)
        is_new_queue = np.r_[
            True,
            (signatures[:, queue_order[1:]] != signatures[:, queue_order[:-1]]).any(0),
        ]
        # Identify each queue by the position of the first poll that reports it.
        self.queues = np.sort(queue_order[is_new_queue])
        self.keys = np.sort(
            queue_order[is_new_queue][np.cumsum(is_new_queue) - 1] * n_polls
            + queue_order
        )
        self.listed, self.elapsed = (
            order[self.keys % n_polls],
            np.r_[0, np.cumsum(self.at[self.keys % n_polls])],
        )
        self.first_queue = np.searchsorted(
            self.queues, np.searchsorted(sort_key, (sort_key // max_gap - 1) * max_gap)
        )
        self.n_queues = np.searchsorted(self.queues, window_end) - self.first_queue

    def meet(self, poll_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compare each poll with nearby queues and return the ranges of ``listed`` that share an ETA difference.

        The arrays hold, per range: the poll's index in ``poll_indices``, the start and end offsets, the total time
        distance and the difference scaled by 6. Each queue yields up to four ranges: one for its earlier polls, and
        one each for its later polls with zero, one or two valid nonzero shifts.
        """
        positions = self.place[poll_indices]
        counts = self.n_queues[positions]
        batch_idx = np.repeat(np.arange(len(poll_indices)), counts)
        pos = positions[batch_idx]
        queue_ids = self.queues[
            self.first_queue[pos]
            + np.arange(len(pos))
            - (np.cumsum(counts) - counts)[batch_idx]
        ]
        bounds = np.searchsorted(
            self.keys, queue_ids * len(self.at) + self.cuts[:, pos]
        )
        start = np.delete(bounds[:-1], 1, 0)
        end = np.delete(bounds[1:], 1, 0)

        poll_etas = self.etas[:, pos]
        queue_etas = self.etas[:, queue_ids]
        prior_costs = _compute_scaled_costs(queue_etas, poll_etas)
        prior_costs[1:][self.opens[:, queue_ids] > self.at[pos]] = np.nan
        costs = np.vstack(
            [
                np.fmin.reduce(prior_costs),
                np.fmin.accumulate(_compute_scaled_costs(poll_etas, queue_etas)),
            ]
        )
        gap_sums = np.abs(
            self.elapsed[end] - self.elapsed[start] - (end - start) * self.at[pos]
        )
        pair_idx, range_idx = np.nonzero(((start < end) & np.isfinite(costs)).T)
        return batch_idx[pair_idx], *(
            values[range_idx, pair_idx] for values in (start, end, gap_sums, costs)
        )


def compute_collector_totals(
    polls: pa.Table, max_gap: int, due_margin: int, max_drift: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``TOTALS_SCHEMA`` batches for the polls marked ``is_own``. Other polls are used only as peers.

    Times are in microseconds from an origin just before the span. ``peers`` holds bitmaps with one bit set per
    compared collector, indexed by its ``number``.
    """
    polls = polls.sort_by(
        [("at", "ascending"), ("collector_id", "ascending")]
    ).combine_chunks()
    poll_times, collector_ids, is_own = (
        polls[name].to_numpy() for name in ("at", "collector_id", "is_own")
    )
    etas = np.array([polls[name].to_numpy() for name in ETAS], float)
    series_ids = (
        polls["service_no"]
        .chunk(0)
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    block, bit = np.divmod(polls["number"].to_numpy(), BITMAP_BITS)
    block_ids, block = np.unique(block, return_inverse=True)
    bitmap_shape = len(block_ids), bit.max() + 1
    collector_idx = np.ravel_multi_index((block, bit), bitmap_shape)

    timeline = PollTimeline(series_ids, poll_times, etas, max_gap, due_margin)
    collector_series_ids = np.unique(
        series_ids * (collector_idx.max() + 1) + collector_idx, return_inverse=True
    )[1]
    same_collector_timeline = PollTimeline(
        collector_series_ids, poll_times, etas, max_gap, due_margin
    )
    peer_idx = collector_idx[timeline.listed]

    def sum_by_poll(
        n: int,
        batch_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        gap_sums: np.ndarray,
        costs: np.ndarray,
    ):
        sizes = end - start
        weights = sizes, gap_sums, sizes * costs, sizes * (costs > 6 * max_drift)
        return np.array(
            [np.bincount(batch_idx, weight, n) for weight in weights], float
        )

    def build_peer_bitmaps(
        collector: int, start: np.ndarray, end: np.ndarray
    ) -> list[tuple[int, bytes]]:
        is_peer = np.zeros(bitmap_shape[0] * bitmap_shape[1], bool)
        for poll_range in map(slice, start.tolist(), end.tolist()):
            is_peer[peer_idx[poll_range]] = True
        is_peer[collector] = False
        bitmaps = np.packbits(is_peer.reshape(bitmap_shape), 1)
        return [
            (block_id, bits.tobytes())
            for block_id, bits in zip(block_ids, bitmaps)
            if bits.any()
        ]

    in_span_idx = np.flatnonzero(is_own)
    in_span_idx = in_span_idx[np.argsort(collector_idx[in_span_idx], kind="stable")]
    batch_numbers = (
        np.cumsum(timeline.n_queues[timeline.place[in_span_idx]])
        // COMPARISONS_PER_BATCH
    )
    for batch in filter(
        len, np.split(in_span_idx, np.flatnonzero(np.diff(batch_numbers)) + 1)
    ):
        batch_idx, start, end, *_ = ranges = timeline.meet(batch)
        if not len(batch_idx):
            continue
        totals = sum_by_poll(len(batch), *ranges) - sum_by_poll(
            len(batch), *same_collector_timeline.meet(batch)
        )
        delay = poll_times[batch] - etas[0, batch]
        collectors, offsets = np.unique(collector_idx[batch], return_index=True)
        totals = np.add.reduceat(
            np.vstack([totals, totals[0] * [np.isfinite(delay), delay > due_margin]]),
            offsets,
            1,
        )

        is_boundary = (start[1:] != end[:-1]) | (batch_idx[1:] != batch_idx[:-1])
        starts_run = np.r_[True, is_boundary]
        ends_run = np.r_[is_boundary, True]
        bounds = np.searchsorted(batch_idx[starts_run], offsets[1:])
        peers = list(
            map(
                build_peer_bitmaps,
                collectors,
                np.split(start[starts_run], bounds),
                np.split(end[ends_run], bounds),
            )
        )
        columns = [
            collector_ids[batch[offsets]],
            *totals,
            pa.array(peers, pa.map_(pa.int64(), pa.binary())),
        ]
        yield pa.record_batch(columns, names=["collector_id", *SUM_COLUMNS, "peers"])
