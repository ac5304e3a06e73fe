"""Exact-size train/test splits that do not depend on row order or partitioning.

A random split hashes each row's key and holds out the lowest hashes. The cutoff is found from hash
bucket counts, so the rows themselves are neither sorted nor shuffled. Keys must be unique.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from stockwright import limits
from stockwright.operators.ordering import SortOrder, add_running_totals
from stockwright.session import map_concurrently
from stockwright.sources.storage import materialize

TEST_FRACTION = 0.25
SEED = 7

_BUCKET_BITS = 12


def _hash_sample_condition(
    rows: DataFrame, key: str, seed: int, sample_size: int
) -> Column:
    """Return a predicate that matches exactly the ``sample_size`` rows with the lowest hashes."""
    if sample_size == 0:
        return lit(False)
    sort_key = expr(f"struct(xxhash64({key}, {seed}) AS draw, {key} AS key)")
    candidates = rows.select(sort_key.alias("ticket"))
    # Extend the hash prefix until the bucket containing the cutoff is small enough to sort. Each
    # iteration collects at most 4,096 counts to the driver.
    for shift in range(64 - _BUCKET_BITS, 0, -_BUCKET_BITS):
        prefix = expr(f"shiftright(ticket.draw, {shift})")
        for bucket, bucket_size in sorted(candidates.groupBy(prefix).count().collect()):
            if sample_size <= bucket_size:
                break
            sample_size -= bucket_size
        candidates = candidates.filter(prefix == bucket)
        if bucket_size <= 2**_BUCKET_BITS:
            break
    cutoff = candidates.orderBy("ticket").take(sample_size)[-1].ticket
    return sort_key <= struct(
        lit(cutoff.draw).alias("draw"), lit(cutoff.key).alias("key")
    )


def _compute_test_size(rows: int, test_fraction: float) -> int:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    return math.ceil(Fraction(str(test_fraction)) * rows)


def _add_split_column(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def random_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` random rows, or return all rows if there are fewer."""
    rows = materialize(df)
    return (
        rows.filter(_hash_sample_condition(rows, key, seed, size))
        if rows.count() > size
        else rows
    )


def train_test_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: "test" for a random ``test_fraction`` of rows (rounded up), else "train"."""
    rows = materialize(df)
    return _add_split_column(
        rows,
        _hash_sample_condition(
            rows, key, seed, _compute_test_size(rows.count(), test_fraction)
        ),
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split like ``train_test_split``, allocating test rows to classes by largest remainder."""
    rows = materialize(df)
    class_counts = dict(
        limits.CLASS_LABEL_LIMIT.collect(
            rows.groupBy(label_col).count().orderBy(label_col)
        )
    )
    total = sum(class_counts.values())
    test_size = _compute_test_size(total, test_fraction)
    test_counts = {
        label: test_size * count // total for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts, key=lambda label: -(test_size * class_counts[label] % total)
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1

    def build_test_condition(label: object) -> Column:
        in_class = col(label_col).eqNullSafe(label)
        return in_class & _hash_sample_condition(
            rows.filter(in_class), key, seed, test_counts[label]
        )

    is_test = lit(False)
    for condition in map_concurrently(
        df.sparkSession, build_test_condition, class_counts
    ):
        is_test |= condition
    return _add_split_column(rows, is_test)


def chronological_split(
    df: DataFrame, order: SortOrder, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split``: "test" for the last ``test_fraction`` of rows in ``order``, rounded up."""
    fraction = Fraction(str(test_fraction))
    rows_after = "(all_position - position)"
    is_test = expr(
        f"{rows_after} * {fraction.denominator} < all_position * {fraction.numerator}"
    )
    numbered = add_running_totals(df, order, {"position": "1"})
    return _add_split_column(numbered, is_test).drop("position", "all_position")
