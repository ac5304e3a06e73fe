"""Data profiling metrics for table completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.functions.numbers import finite
from stockwright.operators.copies import repartition_for_dedup


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and non-finite counts per column, with the table's row and duplicate counts.

    All metrics share one groupBy: identical rows are grouped, then weighted by their count.
    """

    def weighted_count_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, _copies, 0)), 0)"

    column_stats = [f"""named_struct(
            'column_name', '{name}',
            'row_count', {weighted_count_sql('true')},
            'repeated_rows', {weighted_count_sql('true')} - count(*),
            'null_count', {weighted_count_sql(f'{name} IS NULL')},
            'non_finite_count', {weighted_count_sql(f'NOT {finite(name)}') if dtype == 'double' else '0L'}
        )""" for name, dtype in df.dtypes]
    return (
        repartition_for_dedup(df, df.count())
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
        .selectExpr(f"array({', '.join(column_stats)}) AS columns")
        .selectExpr("inline(columns)")
    )
