"""Split a corpus into contiguous shards of roughly equal byte size.

Documents are ordered by id or randomly, and a prefix sum built from per-partition totals gives each
its global byte offset. The total length is split into equal ranges, and each document is assigned
to the shard that contains its midpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from stockwright.llm.frames import pack, checkpoint_and_cleanup, unpack, utf8_bytes
from stockwright.llm.prefix_sums import PrefixSums, split_working_columns
from stockwright.sources.storage import list_data_files

MAX_SHARDS = 1_000_000

_ROW_OVERHEAD_BYTES = 200


def _with_shuffle_key(rows: DataFrame, seed: int) -> DataFrame:
    """Prefix the sort key with a seeded hash of the key and copy number.

    The window is not skewed, as ``split_working_columns`` leaves no key with many duplicates.
    """
    copy_number = row_number().over(Window.partitionBy("key").orderBy("size"))
    sort_hash = xxhash64(lit(seed), "key", "copy").alias("lot")
    numbered = rows.withColumn("copy", copy_number)
    return numbered.withColumn("key", struct(sort_hash, "key", "copy")).drop("copy")


def assign_shards(
    docs: DataFrame,
    num_shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot`` (consecutive index within the shard).

    Shards and slots are zero-based. A document's size is its UTF-8 byte length plus one for a
    separator, so null and empty texts have size 1. Shard sizes differ from the mean by at most the
    size of the largest document. Texts are never split, so one larger than a shard leaves adjacent
    shards empty. Null ids sort first, ties on id are broken by a hash of the text, and duplicate
    rows each get their own slot. Empty input gives empty output, and existing columns with the
    output names are overwritten.

    With ``shuffle_seed``, the order is random but reproducible, and duplicate rows are distributed
    independently. Numbering the duplicates costs a second shuffle of the texts.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}, not {num_shards}")
    key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("text"))
    size = octet_length(utf8_bytes(text_col)).cast("long") + 1
    rows, metadata = split_working_columns(
        pack(docs, key=key, size=size, documents=lit(1))
    )
    if shuffle_seed is not None:
        rows = _with_shuffle_key(rows, shuffle_seed)
        metadata = checkpoint_and_cleanup(_with_shuffle_key(metadata, shuffle_seed))
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 1
    sums = PrefixSums(
        metadata, ["size", "documents"], col("size") + _ROW_OVERHEAD_BYTES
    )

    doubled_midpoint = "CAST(2 * size_before + size AS DECIMAL(20))"
    shard = expr(
        f"CAST({doubled_midpoint} * {num_shards} DIV {2 * total_bytes} AS INT)"
    ).alias("shard")
    shard_starts = (
        sums.over(metadata).groupBy(shard).agg(F.min("documents_before").alias("first"))
    )
    sharded = (
        sums.over(rows)
        .select("*", shard)
        .join(broadcast(shard_starts), "shard", "left")
    )
    position_exprs = "size_before AS byte_offset", "documents_before - first AS slot"
    return unpack(
        sharded.selectExpr("*", *position_exprs), "size", "byte_offset", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to Parquet, partitioned by ``shard``.

    No extra shuffle is needed. Reading a shard's files in name order yields rows in slot order. All
    rows and columns are written unchanged. Empty shards get no directory, and empty input produces
    a schema-only file. Fails if ``path`` already exists.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    if list_data_files(sharded.sparkSession, path).isEmpty():
        sharded.limit(0).write.parquet(path, "append")
