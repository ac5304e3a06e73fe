"""Helpers for adding computed columns to document DataFrames with arbitrary schemas."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockwright.llm.text import blocks
from stockwright.session import session_settings
from stockwright.sources.storage import materialize

_PASSTHROUGH_PREFIX = "carried "
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``join_key``, tolerating skewed keys.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, so
    the aggregate must be checkpointed first.
    """
    return df.join(checkpoint_and_cleanup(agg_df), join_key, how)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where its classes are not importable."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def map_text_batches(
    func: Callable[[list[bytes]], Sequence], schema: StructType | str, text_col: str
) -> Column:
    """Apply ``func`` as a struct Arrow UDF. It maps a block of texts to one sequence per field."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_type(struct_type))

    def process_block(texts: list[bytes]) -> pa.StructArray:
        columns = zip(func(texts), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([process_block(block) for block in blocks(texts)])

    return arrow_udf(process_batch, struct_type)(utf8_bytes(text_col))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names.

    The struct passes through a generator, so filter pushdown cannot make Spark evaluate it twice.
    """
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols``, prefixing all existing columns to avoid name collisions."""
    prefixed_names = (
        f"{_PASSTHROUGH_PREFIX}{i} {name}" for i, name in enumerate(df.columns)
    )
    return df.select("*", *working_cols.values()).toDF(*prefixed_names, *working_cols)


def passthrough_columns(packed: DataFrame) -> list[Column]:
    """Return the columns that ``pack`` prefixed."""
    names = (name for name in packed.columns if name.startswith(_PASSTHROUGH_PREFIX))
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def unpack(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the passthrough columns and append ``result_cols``, replacing same-named columns."""
    names = [
        name.split(" ", 2)[2]
        for name in packed.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = zip(passthrough_columns(packed), names, strict=True)
    restored = (
        column.alias(name)
        for column, name in columns
        if name.lower() not in result_cols
    )
    return packed.select(*restored, *result_cols)
