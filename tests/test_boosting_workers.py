"""Test that short boosting tasks avoid a per-task garbage collection scan of all loaded libraries."""

import gc

import numpy as np

from stockwright.models import boosting


def test_workers_have_few_gc_tracked_objects(spark):
    blocks = spark.sparkContext.parallelize(range(4), 4)
    num_tasks, num_over_limit = boosting._sum_over_blocks(
        blocks, lambda _: np.array([1, len(gc.get_objects()) > 25_000])
    )
    assert (num_tasks, num_over_limit) == (4, 0)
