"""Test pair support, frequent itemsets, connected components and sketches against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stockwright.operators import baskets
from stockwright.operators.components import connected_components
from stockwright.plans import baskets as plans
from stockwright.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    connect_duckdb,
    make_input_df,
)


def make_basket_members(spark, transactions):
    rows = [
        {"txn_id": str(i), "item": item}
        for i, items in enumerate(transactions)
        for item in items
    ]
    return baskets.get_distinct_basket_items(make_input_df(spark, "basket_lines", rows))


def test_association_rules_match_worked_example(spark):
    pairs_df = baskets.compute_pair_support(
        make_basket_members(spark, ["ab", "abb", "a", "c", [None]])
    )
    assert_rows_equal(
        baskets.get_top_rules(baskets.build_association_rules(pairs_df)),
        [
            (1, "b -> a", 0.5, 0.75, 0.5, 1.0, 1.333),
            (2, "a -> b", 0.75, 0.5, 0.5, 0.667, 1.333),
        ],
    )


@pytest.mark.parametrize(("others", "frequent"), [(133, True), (134, False)])
def test_min_support_threshold_is_inclusive(spark, others, frequent):
    members_df = make_basket_members(
        spark, ["abc"] * 7 + [[f"x{i}"] for i in range(others)]
    )
    assert baskets.compute_pair_support(members_df).count() == 3 * frequent
    assert baskets.mine_frequent_itemsets(members_df).count() == 7 * frequent


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Enumerating all item pairs in these two baskets would produce ten billion rows.
    large_df = spark.range(200_000).selectExpr("-1 - id % 2 AS txn", "id DIV 2 AS item")
    two_item_df = spark.range(300_000).selectExpr(
        "id DIV 2 AS txn", "id % 100000 AS item"
    )
    members_df = large_df.union(two_item_df).selectExpr(
        "string(txn) AS txn_id", "string(item) AS item"
    )
    pairs_df = baskets.compute_pair_support(members_df, 0, 5)
    assert_rows_equal(pairs_df.groupBy("baskets").count(), [(5, 50_000)])


def make_members_and_expected_pairs(spark, incidence):
    """Return basket members and pairs with a support count >= 5 from an item-by-basket matrix."""
    item, basket = np.nonzero(incidence)
    members_df = spark.createDataFrame(pa.table({"txn_id": basket, "item": item}))
    matrix = incidence.astype(np.float32)
    expected = []
    for offset in range(0, len(incidence), 1000):
        pair_counts = matrix[offset : offset + 1000] @ matrix[offset:].T
        a, b = np.nonzero(pair_counts >= 5)
        pairs = np.column_stack([a + offset, b + offset, pair_counts[a, b].astype(int)])
        expected += pairs[a < b].tolist()
    return members_df, expected


def test_pair_support_with_skewed_item_frequencies_and_basket_sizes(spark, as_if_huge):
    probabilities = np.full((3000, 300), 0.003)
    probabilities[:, :100], probabilities[:8], probabilities[8:40, 100:] = (
        0.08,
        0.7,
        0.1,
    )
    incidence = np.random.default_rng(10).random(probabilities.shape) < probabilities
    members_df, expected = make_members_and_expected_pairs(spark, incidence)
    assert_rows_equal(
        baskets.compute_pair_support(members_df, 0, 5)["item_a", "item_b", "baskets"],
        expected,
    )


def test_partners_are_ranked_by_exact_fractions(spark):
    # In double precision, all but the first of these shared-to-partner basket ratios are equal.
    scale = 10**15
    ratios = {
        "upper": (scale, scale),
        "middle": (scale + 1, scale + 2),
        "lower": (2 * scale, 2 * scale + 2),
    }
    ratios["least"] = (3 * scale - 1, 3 * scale + 2)
    rows = [
        ("a", name, n_shared, 4 * scale, n_partner, 9 * scale)
        for name, (n_shared, n_partner) in ratios.items()
    ]
    count_fields = "baskets long, baskets_a long, baskets_b long, total long"
    schema = f"item_a string, item_b string, {count_fields}"
    partners_df = baskets.rank_colocation_partners(
        create_small_dataframe(spark, rows, schema)
    ).filter("item = 'a'")
    assert_rows_equal(
        partners_df.select("rank", "partner"),
        [(1, "upper"), (2, "middle"), (3, "lower")],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(300, 400)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (777, 777)]
    actual_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    components = [range(200), [*range(300, 400), 999], range(500, 503)]
    assert_rows_equal(
        actual_df,
        [(node, component[0]) for component in components for node in component],
    )


def test_sketches_deduplicate_transactions_across_months(
    spark, medium_inputs, odd_inputs
):
    for input_dir in (medium_inputs, odd_inputs):
        estimates = collect_by_key(plans.approx_item_support(spark, input_dir), "item")
        exact_result = connect_duckdb(input_dir).sql(
            """SELECT item, count(DISTINCT date_trunc('month', scanned_at)), count(DISTINCT txn_id)
               FROM basket_lines WHERE item IS NOT NULL GROUP BY ROLLUP (item)"""
        )
        expected = {
            item: (months, txn_count)
            for item, months, txn_count in exact_result.fetchall()
        }
        _, total = expected.pop(None)
        assert estimates.keys() == expected.keys()
        for item, (months, txn_count) in expected.items():
            assert estimates[item].months == months
            assert estimates[item].est_baskets == pytest.approx(
                txn_count, rel=0.03, abs=2
            )
            assert estimates[item].est_total == pytest.approx(total, rel=0.03)
