"""Order-dependent calculations that avoid processing a whole table or hot key in a single task.

Rows are range-partitioned and windows are evaluated within each partition. Values carried over from
earlier partitions come from a lookup table with at most two rows per partition. Results are exact
regardless of the partition boundaries. Sort orders must end in a unique tie-breaker column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, row_number

from stockwright.operators.skew import detect_hot_keys, join_lookup
from stockwright.sources.storage import materialize

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order_by: SortOrder, key: str | None) -> DataFrame:
    """Range-partition, add ``_group`` and ``_slice``, and checkpoint to pin the sampled boundaries."""
    partitioned_df = df.repartitionByRange(*([key] if key else []), *order_by)
    group_expr = f"struct({key})" if key else "0"
    return materialize(
        partitioned_df.selectExpr(
            "*", f"{group_expr} AS _group", "spark_partition_id() AS _slice"
        )
    )


def _add_window_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, str],
    partition_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, expr in measures.items():
        total = F.expr(f"sum({expr})")
        totals |= {
            name: total.over(running_window),
            f"all_{name}": total.over(unbounded_window),
        }
    return df.withColumns(totals)


def _add_range_partitioned_totals(
    df: DataFrame, order_by: SortOrder, measures: Mapping[str, str], key: str | None
) -> DataFrame:
    partitioned_df = _range_partition(df, order_by, key)
    subtotals_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    )
    group_window = "(PARTITION BY _group)"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = f"(PARTITION BY _group ORDER BY _slice {frame})"
    # Only the first and last groups in a partition can span multiple partitions.
    offsets_df = subtotals_df.selectExpr(
        "_group",
        "_slice",
        f"count(*) OVER {group_window} AS _slices",
        *(
            f"sum({name}) OVER {preceding_window} AS _before_{name}"
            for name in measures
        ),
        *(f"sum({name}) OVER {group_window} AS _whole_{name}" for name in measures),
    ).filter("_slices > 1")

    totals = []
    for name in measures:
        totals.append(f"{name} + coalesce(_before_{name}, 0) AS {name}")
        totals.append(f"coalesce(_whole_{name}, all_{name}) AS all_{name}")
    return (
        _add_window_totals(partitioned_df, order_by, measures, ["_group", "_slice"])
        .join(broadcast(offsets_df), ["_group", "_slice"], "left")
        .selectExpr(*(f"`{column}`" for column in df.columns), *totals)
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, str],
    key: str | None = None,
) -> DataFrame:
    """Add running totals that include the current row, globally or per ``key``.

    ``measures`` maps a name to a non-null SQL expression. The running total gets that name and the
    grand total is named ``all_<name>``. The expression ``"1"`` gives a row number and a row count.
    """
    if key is None:
        return _add_range_partitioned_totals(df, order_by, measures, None)
    hot_keys_df = detect_hot_keys(df, key)
    if hot_keys_df is None:
        return _add_window_totals(df, order_by, measures, [key])
    df = materialize(df)
    is_hot = df[key].eqNullSafe(hot_keys_df[key])
    non_hot_df = _add_window_totals(
        df.join(hot_keys_df, is_hot, "anti"), order_by, measures, [key]
    )
    return non_hot_df.unionByName(
        _add_range_partitioned_totals(
            df.join(hot_keys_df, is_hot, "semi"), order_by, measures, key
        )
    )


def add_global_lag(
    df: DataFrame, order_by: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``input_col`` as ``output_col``, in ascending order over the whole table."""
    partitioned_df = _range_partition(df, order_by, None)
    sort_key = ", ".join(order_by)
    boundary_values_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.expr(f"max_by({input_col}, struct({sort_key})) AS _last"))
        .selectExpr(
            "_slice",
            "lag(_last) OVER (PARTITION BY _group ORDER BY _slice) AS _carried",
        )
    )
    window = f"OVER (PARTITION BY _slice ORDER BY {sort_key})"
    return partitioned_df.join(broadcast(boundary_values_df), "_slice").selectExpr(
        "* EXCEPT (_group, _slice, _carried)",
        f"IF(row_number() {window} = 1, _carried, lag({input_col}) {window}) AS {output_col}",
    )


def add_stored_position(parquet_df: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number in a Parquet table by file name and row index."""
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    file_counts_df = add_running_totals(
        indexed_df.groupBy("_file").count(), ["_file"], {"through": "count"}
    )
    offsets_df = file_counts_df.selectExpr("_file", "through - count AS _before")
    return join_lookup(indexed_df, offsets_df, "_file", "_row").selectExpr(
        "* EXCEPT (_file, _row, _before)", "_before + _row + 1 AS position"
    )


def top_n(
    df: DataFrame, order_by: SortOrder, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``keys``, with a 1-based ``rank`` column.

    Each task applies the limit locally before the shuffle, so hot keys do not cause skew.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")
