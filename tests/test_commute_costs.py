"""Check that commute estimates shuffle by route rather than by route and hour."""

from __future__ import annotations

from kerbside.commutes.queries import commute_door_to_door
from tests import building as b
from tests.plans import shuffles, writes
from tests.traces import CLEAN_INPUT_TABLES


def test_route_shuffle_keys_exclude_hour(spark, tmp_path):
    with writes() as written:
        result = commute_door_to_door(
            spark, b.write_tables(tmp_path, **CLEAN_INPUT_TABLES)
        )
    shuffle_keys = {
        keys for df in (*written.values(), result) for keys, _ in shuffles(df)
    }
    route_keys = [
        keys for keys in shuffle_keys if "shape" in keys or "commuter_id" in keys
    ]
    assert route_keys and not [keys for keys in route_keys if "hour" in keys]
    assert set(b.rows_of(result, "basis")) == {("followed",), ("estimated",)}
