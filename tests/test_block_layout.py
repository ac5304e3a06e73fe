"""Test that rows are binned before the shuffle and assigned to blocks deterministically."""

import numpy as np

from stockwright.models import binned


def test_blocks_are_built_in_one_shuffle(spark):
    df = spark.range(0, 700, 1, 5).selectExpr(
        "350 - id AS _draw",
        "array(double(id % 3), double(id % 2)) AS _features",
        "id AS _value",
    )
    blocks = binned.as_blocks(df, [[0.0, 1.5], [0.5]], blocks=7, partitions=3)
    assert blocks.toDebugString().count(b"Shuffled") == 1
    partitions = blocks.glom().collect()
    blocks.unpersist()
    assert [[block[0] for block in partition] for partition in partitions] == [
        [0, 3, 6],
        [1, 4],
        [2, 5],
    ]
    for block_id, bins, ids in (
        block for partition in partitions for block in partition
    ):
        assert ids.tolist() == [
            n for n in reversed(range(700)) if (350 - n) % 7 == block_id
        ]
        assert np.array_equal(bins, [ids % 3, ids % 2])
