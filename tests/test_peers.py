"""Check that collector comparisons cover all peers while scaling with poll count rather than pair count."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np

from kerbside.quality.peers import PollTimeline
from kerbside.quality.queries import collector_agreement
from tests import building as b
from tests.comparing import assert_matches_sql_definition


def test_polls_with_identical_etas_are_matched_as_ranges():
    n = 20_000
    etas = np.repeat([[600e6], [1200e6], [np.nan]], n, 1)
    timeline = PollTimeline(
        np.zeros(n, np.int64), np.arange(n), etas, 60_000_000, 120_000_000
    )
    _, start, end, time_gaps, eta_diffs = timeline.meet(np.arange(n))
    assert len(start) == 2 * (n - 1)
    assert ((end - start).sum(), time_gaps.sum(), eta_diffs.max()) == (
        n * (n - 1),
        (n**3 - n) // 3,
        0,
    )


def test_agreement_matches_sql_for_mixed_queues_and_repeated_collectors_across_window_boundary(
    spark, tmp_path
):
    rng = random.Random(5)
    etas = ["08:56", "08:58", "09:00", "09:01", "09:02", "09:03", "09:14", None]
    queues = [rng.choices(etas, k=3) for _ in range(9)] + [
        ["09:14"],
        [None, "09:02"],
        [None, None, "09:03"],
    ]
    polls = [
        b.make_poll(
            stop,
            b.at("08:57") + timedelta(seconds=offset_seconds),
            *[
                b.service(service_no, *rng.choice(queues))
                for service_no in rng.sample(["1", "2", None], 2)
            ],
            collector=(rng.randrange(40) - 20) * 10**12,
        )
        for stop, n_polls in (("A", 150), ("B", 12))
        for offset_seconds in rng.sample(range(360), n_polls)
    ]
    data_dir = b.write_tables(tmp_path, raw_arrivals=polls)
    assert_matches_sql_definition(
        collector_agreement(spark, data_dir), "collector_agreement", data_dir
    )
