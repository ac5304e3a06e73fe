"""Market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import baskets as mining
from stockwright.sources.tables import publish_results, read_input


def _load_basket_items(spark: SparkSession, input_dir: str) -> DataFrame:
    return mining.get_distinct_basket_items(
        read_input(spark, input_dir, "basket_lines")
    )


def baskets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sorted, distinct items in each transaction."""
    return mining.build_baskets(_load_basket_items(spark, input_dir))


def item_support(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fraction of baskets that contain each item."""
    return mining.compute_item_support(_load_basket_items(spark, input_dir))


def pair_support(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return item pairs with at least 5% support."""
    pairs = mining.compute_pair_support(_load_basket_items(spark, input_dir))
    return pairs.select("item_a", "item_b", "baskets", "support")


def association_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rules in both directions for each frequent pair, with support, confidence and lift."""
    return mining.build_association_rules(
        mining.compute_pair_support(_load_basket_items(spark, input_dir))
    )


def top_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 12 association rules by lift."""
    return mining.get_top_rules(association_rules(spark, input_dir))


def frequent_itemsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return itemsets of any size with at least 5% support, as candidate product kits."""
    return mining.mine_frequent_itemsets(_load_basket_items(spark, input_dir))


def colocation_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three storage colocation partners for each item."""
    return mining.rank_colocation_partners(
        mining.find_affinity_pairs(_load_basket_items(spark, input_dir))
    )


def colocation_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group items into storage zones by connected components of strong co-purchase links."""
    return mining.find_colocation_groups(
        mining.find_affinity_pairs(_load_basket_items(spark, input_dir))
    )


def approx_item_support(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches of each item's transactions and estimate support from them."""
    basket_lines = read_input(spark, input_dir, "basket_lines")
    sketches = {
        "Item_Month_Sketches": mining.build_monthly_sketches(basket_lines, "item"),
        "Month_Sketches": mining.build_monthly_sketches(basket_lines),
    }
    published = publish_results(sketches, output_dir)
    return mining.estimate_item_support(
        published["Item_Month_Sketches"], published["Month_Sketches"]
    )
