"""Tests that the input to frequent itemset mining has bounded partition sizes."""

from pyspark.ml.fpm import FPGrowth

from stockwright.operators import baskets, copies
from stockwright.session import session_settings
from tests.support import assert_rows_equal
from tests.test_basket_layout import get_partition_sizes


def test_fpgrowth_input_is_spread_across_partitions(spark, monkeypatch):
    partition_sizes, original_fit = [], FPGrowth.fit

    def spy_fit(self, baskets_df):
        partition_sizes.extend(get_partition_sizes(baskets_df))
        return original_fit(self, baskets_df)

    monkeypatch.setattr(FPGrowth, "fit", spy_fit)
    monkeypatch.setattr(copies, "_ROWS_PER_TASK", 1000)
    lines = spark.range(6000).selectExpr(
        "string(id DIV 2) AS txn_id", "string(id % 2) AS item"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        itemsets = baskets.mine_frequent_itemsets(
            baskets.get_distinct_basket_items(lines)
        )
    assert_rows_equal(
        itemsets["item_count", "baskets"], [(1, 3000), (1, 3000), (2, 3000)]
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600
