"""Tests that running totals, lookup joins and train/test splits do not depend on partitioning."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stockwright.operators import splits
from stockwright.operators.copies import deduplicate_within_batches
from stockwright.operators.ordering import add_running_totals, top_n, add_global_lag
from stockwright.operators.skew import detect_hot_keys, join_lookup
from stockwright.session import session_settings, create_small_dataframe
from tests.support import assert_rows_equal

_random = random.Random(3)
ROWS = [
    (
        row_id,
        _random.choice([*["hot"] * 3, None, f"k{row_id % 90}"]),
        _random.randrange(-5, 9),
    )
    for row_id in _random.sample(range(1000), 400)
]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, "id bigint, key string, amount bigint")


def test_global_running_totals(rows, as_if_huge):
    ordered = sorted(ROWS, reverse=True)
    sums = list(accumulate(row[2] for row in ordered))
    result = add_running_totals(rows, [desc("id")], {"total": "amount"})
    assert_rows_equal(
        result, [(*row, total, sums[-1]) for row, total in zip(ordered, sums)]
    )


def test_running_totals_per_key_with_hot_and_null_keys(rows, as_if_huge):
    expected = []
    for key in {row[1] for row in ROWS}:
        group = sorted(row for row in ROWS if row[1] == key)
        sums = list(accumulate(row[2] for row in group))
        expected += [(*row, total, sums[-1]) for row, total in zip(group, sums)]
    assert {row.key for row in detect_hot_keys(rows, "key").collect()} == {"hot", None}
    assert_rows_equal(
        add_running_totals(rows, ["id"], {"total": "amount"}, key="key"), expected
    )


def test_global_lag_crosses_partitions_and_preserves_nulls(rows, as_if_huge):
    ordered = sorted(ROWS)
    lagged_keys = [None, *(row[1] for row in ordered)]
    result = add_global_lag(rows, ["id"], "key", "previous")
    assert_rows_equal(result, [(*row, key) for row, key in zip(ordered, lagged_keys)])


def test_top_n_per_key_is_limited_before_the_shuffle(rows, capsys):
    top_df = top_n(rows, ["id"], 2, ["key"])
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert top_df.count() == sum(
        min(size, 2) for size in Counter(row[1] for row in ROWS).values()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, rows, as_if_huge, how):
    lookup = create_small_dataframe(
        spark, [("hot", 1), ("k7", 2), ("unused", 3)], "key string, value int"
    )
    assert_rows_equal(
        join_lookup(rows, lookup, "key", "id", how),
        rows.join(lookup, "key", how).collect(),
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined = join_lookup(df, df.select("key").distinct(), "key", "id")
        partition_sizes = Counter(
            row[0] for row in joined.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 600


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, rows, capsys
):
    def explain_join(width):
        lookup = (
            rows.select("key")
            .distinct()
            .selectExpr("key", f"repeat('x', {width}) AS note")
        )
        join_lookup(rows, lookup, "key", "id").explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.stockwright.broadcastBytes": "10000"}):
        assert "BroadcastHashJoin" in explain_join(1)
        assert "BroadcastHashJoin" not in explain_join(1000)


def test_batch_deduplication_reduces_duplicates_without_shuffle(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id"
    )
    id_counts = Counter(
        row.id for row in deduplicate_within_batches(df, "id").collect()
    )
    assert len(id_counts) == 40_001 and id_counts[-1] <= 6


@pytest.mark.parametrize("size", [0, 1, 5, 400])
def test_random_split_has_exact_size(rows, size):
    split_df = splits.train_test_split(rows.orderBy("id").limit(size), "id")
    assert (split_df.count(), split_df.filter("split = 'test'").count()) == (
        size,
        math.ceil(size / 4),
    )


def test_random_split_depends_only_on_seed(rows, monkeypatch):
    def get_holdout_ids(df, seed=7):
        split_rows = splits.train_test_split(df, "id", seed=seed).collect()
        return {row.id for row in split_rows if row.split == "test"}

    holdout_ids = get_holdout_ids(rows)
    assert holdout_ids != get_holdout_ids(rows, seed=8)
    assert 400 < sum(holdout_ids) / len(holdout_ids) < 600
    # Use few buckets so the cutoff search takes several passes, as it does on large tables.
    monkeypatch.setattr(splits, "_BUCKET_BITS", 2)
    assert holdout_ids == get_holdout_ids(
        rows.repartition(5).sortWithinPartitions("amount")
    )


@pytest.mark.parametrize(
    ("zeros", "ones", "expected"),
    [
        (70, 30, {0: 18, 1: 7}),
        (2, 2, {0: 1}),
        (1, 2, {1: 1}),
        (0, 9, {1: 3}),
        (0, 0, {}),
    ],
)
def test_stratified_split_allocates_by_largest_remainder(spark, zeros, ones, expected):
    df = spark.range(zeros + ones).selectExpr(
        "string(id) AS id", f"int(id >= {zeros}) AS label"
    )
    split_rows = splits.stratified_split(df, "id", "label").collect()
    assert Counter(row.label for row in split_rows if row.split == "test") == expected


def test_chronological_split_holds_out_the_last_rows(spark, as_if_huge):
    split_rows = splits.chronological_split(spark.range(9), ["id"]).collect()
    assert sorted(row.id for row in split_rows if row.split == "test") == [6, 7, 8]
