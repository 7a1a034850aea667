from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from kerbside.llm.sharding import ShardMapStore, add_shard_positions, write_shards
from tests.llm.corpora import documents, with_conflicting_columns

ROWS = [(n, f"text {n // 2} " * (1 + n // 2 % 9)) for n in range(3000)]


def loads(assigned_rows: list) -> list[int]:
    shard_bytes = Counter()
    for row in assigned_rows:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 8
    return [shard_bytes[shard] for shard in range(max(shard_bytes) + 1)]


def test_shards_are_balanced_and_only_hot_keys_are_split(spark, tmp_path):
    hot_text = "é" * 40
    edge_cases = [(-1, None), (-2, ""), (None, "no id"), ROWS[0], (-3, "long " * 2000)]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*ROWS, *edge_cases, *((5000 + n, hot_text) for n in range(1500))]
        ),
        ["shard", "size"],
    )
    assigned_df = ShardMapStore(spark, tmp_path).rebalance(docs_df, 8).assign(docs_df)
    rows = add_shard_positions(assigned_df).collect()

    assert (
        len(rows) == 4505
        and max(loads(rows)) <= 1.01 * min(loads(rows))
        and len(loads(rows)) == 8
    )
    shards_by_text = defaultdict(set)
    positions_by_shard = defaultdict(list)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
        positions_by_shard[row.shard].append(row.slot)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )

    write_shards(assigned_df, f"{tmp_path}/shards")
    assert loads(spark.read.parquet(f"{tmp_path}/shards").collect()) == loads(rows)


def test_rebalancing_limits_data_movement_and_keeps_old_versions(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    store = ShardMapStore(spark, tmp_path)
    initial_map = store.rebalance(docs_df, 8)
    assert store.rebalance(docs_df.repartition(5), 8) == initial_map

    scaled_up_map = store.rebalance(docs_df, 9)
    before = initial_map.assign(docs_df).collect()
    after = scaled_up_map.assign(docs_df).collect()
    moved = [
        new for old, new in zip(before, after, strict=True) if old.shard != new.shard
    ]
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]
    assert sum(loads(moved)) < 1.1 * sum(loads(after)) / 9
    assert max(loads(after)) <= 1.02 * min(loads(after))

    scaled_down_sizes = loads(store.rebalance(docs_df, 3).assign(docs_df).collect())
    assert len(scaled_down_sizes) == 3 and max(scaled_down_sizes) <= 1.02 * min(
        scaled_down_sizes
    )
    assert (store.read(1), store.read(2), store.read().version) == (
        initial_map,
        scaled_up_map,
        3,
    )


def test_empty_input_assigns_slots_round_robin(spark, tmp_path):
    empty_df = documents(spark, [])
    shard_map = ShardMapStore(spark, tmp_path).rebalance(empty_df, 3, n_slots=6)
    assert (
        shard_map.owners == [0, 1, 2, 0, 1, 2]
        and add_shard_positions(shard_map.assign(empty_df)).count() == 0
    )
    with pytest.raises(ValueError, match="from 1 to 6"):
        ShardMapStore(spark, tmp_path).rebalance(empty_df, 7)
