"""Tests that pair counting shuffles normal-sized baskets once, regardless of catalogue size."""

from stockwright.operators import baskets
from stockwright.operators.skew import Lookup
from tests.support import assert_rows_equal
from tests.test_baskets import make_basket_members


def test_normal_sized_baskets_skip_large_catalogue_join(spark, as_if_huge, monkeypatch):
    join_input_counts, original_join = [], Lookup.join

    def spy_join(self, df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_join(self, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join", spy_join)
    transactions = [["a", "b", f"rare {n}"] for n in range(100)] + [
        ["a", "b", *map(str, range(38))]
    ]
    pairs = baskets.compute_pair_support(make_basket_members(spark, transactions), 0, 5)
    assert_rows_equal(
        pairs["item_a", "item_b", "baskets", "total"], [("a", "b", 101, 101)]
    )
    assert max(join_input_counts) == 40
