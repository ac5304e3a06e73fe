"""Test that baskets are built in a single shuffle with bounded partition sizes."""

from pyspark.sql.functions import spark_partition_id

from stockwright.operators import baskets, copies
from stockwright.session import session_settings
from tests.support import assert_rows_equal


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_basket_aggregation_reuses_deduplication_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(copies, "_ROWS_PER_TASK", 2000)
    lines_df = spark.range(12_000).selectExpr(
        "string(id DIV 4) AS txn_id", "string(id % 3) AS item"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        baskets_df = baskets.build_baskets(baskets.get_distinct_basket_items(lines_df))
        baskets_df.explain()
        sizes = get_partition_sizes(baskets_df.filter("items = array('0', '1', '2')"))
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sum(sizes) == 3000 and max(sizes) < 600


def test_skewed_basket_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "_ROWS_PER_TASK", 20_000)
    columns = "IF(id < 300000, 'giant', '') AS txn_id", "string(id % 200000) AS item"
    lines_df = spark.range(300_000).selectExpr(*columns)
    members_df = baskets.get_distinct_basket_items(lines_df)
    assert max(get_partition_sizes(members_df)) < 100_000
    assert_rows_equal(
        baskets.build_baskets(members_df).drop("items"), [("giant", 200_000)]
    )
