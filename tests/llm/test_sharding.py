from collections import Counter

import pytest

from sparkyard.llm.sharding import assign_shards, claim_slots


def test_slots_are_shared_evenly_and_mostly_stay_when_a_shard_leaves():
    shards = [f"s{i}" for i in range(10)]
    owners = claim_slots(shards, 10_007)
    held = Counter(owners)
    assert set(held) == set(range(10)) and max(held.values()) - min(held.values()) <= 1
    fewer = claim_slots(shards[:-1], 10_007)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 9)
    assert moved < 0.25 * len(owners)


@pytest.mark.parametrize("shards,size", [(["a"], 10), ([], 7), (["a", "a"], 7), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        claim_slots(shards, size)


def test_rows_keep_their_columns_and_nulls_are_placed(spark):
    df = spark.createDataFrame([(1, "x", "old"), (None, "y", None), (1, "z", None)], "id long, t string, shard string")
    rows = assign_shards(df, ["id"], ["a", "b"], 7).collect()
    assert len(rows) == 3 and {r["shard"] for r in rows} <= {"a", "b"}
    assert len({r["shard"] for r in rows if r["id"] == 1}) == 1
    assert assign_shards(df.limit(0), ["id"]).count() == 0
