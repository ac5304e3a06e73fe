"""Incremental aggregation of sequentially computed partial sums, with bounded disk usage."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.sources.storage import (
    mark_materialized,
    delete_folder,
    new_work_folder_path,
)

_PARTS_PER_MERGE = 16


def _write(df: DataFrame) -> dict[str, DataFrame]:
    """Write ``df`` to a new Parquet directory and return ``{path: DataFrame read from it}``."""
    path = new_work_folder_path(df.sparkSession, "sums")
    df.write.parquet(path)
    return {path: df.sparkSession.read.schema(df.schema).parquet(path)}


def _merge_partial_sums(
    parts_by_path: dict[str, DataFrame], key: str, value_col: str
) -> dict[str, DataFrame]:
    """Sum the tables written by ``_write`` into a new table and delete the inputs."""
    union_df = reduce(DataFrame.union, parts_by_path.values())
    sum_expr = (
        F.sum(value_col).cast(union_df.schema[value_col].dataType).alias(value_col)
    )
    merged = _write(union_df.groupBy(key).agg(sum_expr))
    for path in parts_by_path:
        delete_folder(union_df.sparkSession, path)
    return merged


def aggregate_partial_sums(
    parts: Iterable[DataFrame],
    key: str,
    value_col: str,
    parts_per_fold: int = _PARTS_PER_MERGE,
) -> DataFrame:
    """Materialize the sum of ``value_col`` per ``key`` over one or more parts, preserving its type.

    Each part is projected to these two columns and written before the next is requested, so its
    broadcasts can be released. Whenever ``parts_per_fold`` parts accumulate, they are merged into
    one and deleted, which limits disk usage to that many parts plus their merged result.
    """
    parts_by_path: dict[str, DataFrame] = {}
    for written in map(lambda part: _write(part.select(key, value_col)), parts):
        parts_by_path |= written
        if len(parts_by_path) >= parts_per_fold:
            parts_by_path = _merge_partial_sums(parts_by_path, key, value_col)
    if not parts_by_path:
        raise ValueError("There are no parts to add up")
    (totals_df,) = (
        parts_by_path
        if len(parts_by_path) == 1
        else _merge_partial_sums(parts_by_path, key, value_col)
    ).values()
    return mark_materialized(totals_df)
