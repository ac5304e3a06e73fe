"""Market basket analysis: support, association rules, frequent itemsets and co-location.

Operators take ``basket_items``, one row per basket and item, so no basket has to fit in one row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from stockwright.functions.numbers import double, widen_integer, round_half_even
from stockwright.operators.components import connected_components
from stockwright.operators.cooccurrence import (
    PAIR,
    item_lists,
    join_both_items,
    listed_members,
    pair_counts,
)
from stockwright.operators.copies import repartition_for_dedup
from stockwright.operators.ordering import top_n
from stockwright.operators.skew import (
    Lookup,
    split_hot_keys,
    join_lookup,
    add_global_aggregates,
)
from stockwright.session import get_shuffle_partitions, create_small_dataframe
from stockwright.sources.storage import materialize

MIN_SUPPORT = 0.05
MIN_LIFT = 1.05
MIN_SHARED_BASKETS = 5
RULE_MEASURES = (
    "supp_antecedent",
    "supp_consequent",
    "supp_pair",
    "confidence",
    "lift",
)

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_distinct_basket_items(basket_lines: DataFrame) -> DataFrame:
    """Return one row per transaction and item, dropping lines with a null item.

    Except for oversized transactions, each transaction's lines go to one partition of bounded size,
    so later steps that group by transaction can reuse the deduplication shuffle.
    """
    lines = basket_lines.filter("item IS NOT NULL").select("txn_id", "item")
    if lines.isStreaming:
        return lines.distinct()
    salted, partition_keys = split_hot_keys(lines, "txn_id", "item")
    return (
        repartition_for_dedup(salted, basket_lines.count(), *partition_keys)
        .distinct()
        .drop("_piece")
    )


def build_baskets(basket_items: DataFrame) -> DataFrame:
    """Collect each transaction's items into a sorted array, bounded by the catalogue size."""
    return basket_items.groupBy("txn_id").agg(
        expr("sort_array(collect_list(item)) AS items"),
        expr("int(count(*)) AS item_count"),
    )


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(expr("count(*) AS baskets"))


def _count_baskets(basket_lists: DataFrame) -> int:
    split_count_expr = "count(DISTINCT IF(_piece IS NULL, NULL, txn_id))"
    return basket_lists.selectExpr(
        f"count_if(_piece IS NULL) + {split_count_expr}"
    ).first()[0]


def _min_support_count(min_support: float, total_baskets: int) -> int:
    return max(1, math.ceil(Fraction(str(min_support)) * total_baskets))


def compute_item_support(basket_items: DataFrame) -> DataFrame:
    """Compute the number and fraction of baskets that contain each item."""
    item_counts = add_global_aggregates(
        _count_baskets_per_item(basket_items),
        basket_items,
        total="count(DISTINCT txn_id)",
    )
    return item_counts.selectExpr("item", "baskets", "baskets / total AS support")


def compute_pair_support(
    basket_items: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = 1
) -> DataFrame:
    """Return the item pairs that meet both thresholds, with their ``baskets`` and ``support``.

    Rows also include each item's basket count, ``baskets_a`` and ``baskets_b``, and the ``total``.
    """
    basket_lists = materialize(item_lists(basket_items))
    total_baskets = _count_baskets(basket_lists)
    min_count = max(min_baskets, _min_support_count(min_support, total_baskets))
    # Prune infrequent items first: a pair cannot be more frequent than either of its items.
    frequent_items = Lookup(
        _count_baskets_per_item(listed_members(basket_lists)).filter(
            f"baskets >= {min_count}"
        ),
        "item",
    )
    pairs = join_both_items(
        pair_counts(basket_lists, frequent_items, min_count), frequent_items
    )
    return pairs.selectExpr(
        *PAIR,
        "baskets",
        f"baskets / {total_baskets} AS support",
        "baskets_a",
        "baskets_b",
        f"{total_baskets}L AS total",
    )


def _to_directed_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item_a, baskets_a, item_b, baskets_b, item_b, baskets_b, item_a, baskets_a)"
        " AS (item, item_baskets, partner, partner_baskets)",
        "baskets",
        "total",
    )


def build_association_rules(pairs: DataFrame) -> DataFrame:
    """Build a rule in each direction for every pair, with support, confidence and lift."""
    measures = _to_directed_pairs(pairs).selectExpr(
        "item",
        "partner",
        "item_baskets / total AS supp_antecedent",
        "partner_baskets / total AS supp_consequent",
        "baskets / total AS supp_pair",
        "supp_pair / supp_antecedent AS confidence",
        "supp_pair / (supp_antecedent * supp_consequent) AS lift",
    )
    return measures.selectExpr(
        "item AS antecedent",
        "partner AS consequent",
        "concat(item, ' -> ', partner) AS rule",
        *(f"{round_half_even(measure, 3)} AS {measure}" for measure in RULE_MEASURES),
    )


def filter_rules_by_lift(rules: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """Keep the rules whose rounded lift is strictly greater than ``min_lift``."""
    return rules.filter(f"lift > {double(min_lift)}")


def get_top_rules(
    rules: DataFrame, min_lift: float = MIN_LIFT, n: int = 12
) -> DataFrame:
    """Return the top ``n`` rules above ``min_lift``, ranked by lift, then confidence."""
    order = [desc("lift"), desc("confidence"), "rule", "antecedent"]
    return top_n(filter_rules_by_lift(rules, min_lift), order, n).select(
        "rank", "rule", *RULE_MEASURES
    )


def mine_frequent_itemsets(
    basket_items: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine itemsets of any size that meet ``min_support``, using FP-growth.

    Baskets are first filtered to the frequent items, which number at most the mean basket size
    divided by ``min_support``. This bounds every array, regardless of the original basket size.
    """
    spark = basket_items.sparkSession
    basket_lists = materialize(item_lists(basket_items))
    basket_items = listed_members(basket_lists)
    total_baskets = _count_baskets(basket_lists)
    min_count = _min_support_count(min_support, total_baskets)
    frequent_items = materialize(
        _count_baskets_per_item(basket_items).filter(f"baskets >= {min_count}")
    )
    filtered_items = join_lookup(
        basket_items, frequent_items.select("item"), "item", "txn_id"
    )
    filtered_items = repartition_for_dedup(
        filtered_items, frequent_items.agg(F.sum("baskets")).first()[0] or 0, "txn_id"
    )
    filtered_baskets = materialize(build_baskets(filtered_items).select("items"))
    itemsets = create_small_dataframe(spark, [], "items array<string>, freq bigint")
    if filtered_count := filtered_baskets.count():
        # MLlib uses ceil(minSupport * rows); subtracting 0.5 makes that exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / filtered_count,
            numPartitions=get_shuffle_partitions(spark),
        )
        itemsets = fp_growth.fit(filtered_baskets).freqItemsets
    return itemsets.selectExpr(
        "sort_array(items) AS items",
        "size(items) AS item_count",
        "freq AS baskets",
        f"freq / {total_baskets} AS support",
    )


def find_affinity_pairs(
    basket_items: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Find pairs that share at least ``min_baskets`` baskets, with exact lift above ``min_lift``.

    No relative support threshold is applied, so slow-moving items are included.
    """
    threshold = Fraction(str(min_lift))
    return compute_pair_support(basket_items, 0, min_baskets).filter(
        f"{widen_integer('baskets')} * total * {threshold.denominator}"
        f" > {widen_integer('baskets_a')} * baskets_b * {threshold.numerator}"
    )


def rank_colocation_partners(pairs: DataFrame, n: int = 3) -> DataFrame:
    """Rank each item's top ``n`` partners in ``find_affinity_pairs`` by lift, then basket count."""
    # For a given item, lift is proportional to baskets / partner_baskets. The first 36 decimals
    # distinguish any two such fractions, which a double cannot once counts pass tens of millions.
    scale = 10**18
    scaled_expr = f"{widen_integer('baskets')} * {scale}"
    directed_pairs = _to_directed_pairs(pairs).selectExpr(
        "*",
        f"{scaled_expr} DIV partner_baskets AS leading_digits",
        f"{scaled_expr} % partner_baskets * {scale} DIV partner_baskets AS further_digits",
    )
    order = [desc("leading_digits"), desc("further_digits"), desc("baskets"), "partner"]
    return top_n(directed_pairs, order, n, ["item"]).selectExpr(
        "item",
        "rank",
        "partner",
        "baskets",
        "baskets / item_baskets AS confidence",
        "double(baskets) * total / (double(item_baskets) * partner_baskets) AS lift",
    )


def find_colocation_groups(pairs: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Group items into connected components of the pairs from ``find_affinity_pairs``.

    A pair forms an edge if its confidence is at least ``min_confidence`` in both directions.
    """
    threshold = Fraction(str(min_confidence))
    meets_threshold = f"baskets * {threshold.denominator} >= greatest(baskets_a, baskets_b) * {threshold.numerator}"
    edges = materialize(pairs.filter(meets_threshold).select(*PAIR))
    degrees = (
        edges.selectExpr("explode(array(item_a, item_b)) AS item")
        .groupBy("item")
        .count()
    )
    items = materialize(
        connected_components(edges, *PAIR)
        .toDF("item", "group_id")
        .join(degrees, "item")
    )
    group_sizes = items.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return join_lookup(items, group_sizes, "group_id", "item").selectExpr(
        "item", "group_id", "group_size", "count AS links"
    )


def build_monthly_sketches(basket_lines: DataFrame, *keys: str) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of transaction IDs per month and optional ``keys``."""
    return (
        basket_lines.filter("item IS NOT NULL")
        .groupBy(*keys, expr("trunc(date(scanned_at), 'month') AS month"))
        .agg(expr(f"hll_sketch_agg(xxhash64(txn_id), {_HLL_LG_CONFIG_K}) AS receipts"))
    )


def estimate_item_support(
    item_sketches: DataFrame, month_sketches: DataFrame
) -> DataFrame:
    """Estimate item support from sketches alone. A transaction that spans months counts once."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(receipts))"
    item_estimates = item_sketches.groupBy("item").agg(
        expr("count(*) AS months"), expr(f"{estimate_expr} AS est_baskets")
    )
    return add_global_aggregates(
        item_estimates, month_sketches, est_total=estimate_expr
    ).selectExpr("*", "est_baskets / est_total AS est_support")
