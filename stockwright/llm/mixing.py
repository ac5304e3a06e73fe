"""Mix sources to target weights by systematic sampling, using only Spark SQL.

Each document has an expected copy count of ``target / source size``. These counts are summed
cumulatively within each source, starting from a random offset, and a document is emitted once for
every integer that its interval of the sum crosses (Madow 1949). Documents are sorted by size, so
rounding errors cancel between similarly sized documents and each source deviates from its target
by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stockwright.llm.frames import pack, checkpoint_and_cleanup, unpack
from stockwright.llm.prefix_sums import PrefixSums, split_working_columns
from stockwright.operators.skew import Lookup

_WORD = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so results do not depend on the order in which partitions are aggregated.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9
# Estimated size of a row's non-text columns, in words.
_ROW_OVERHEAD_WORDS = 30


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return struct(isnull(source_col).alias("unnamed"), col(source_col).alias("name"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources_df = docs.select(
        _source_key(source_col).alias("key"), lit(1).alias("sources")
    )
    sources_df = checkpoint_and_cleanup(sources_df.distinct())
    cycle_idx = (col("sources_before") % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_idx)
    ranked_df = PrefixSums(sources_df, ["sources"], lit(1)).over(sources_df)
    return ranked_df.select(col("key.name").alias("source"), weight.alias("weight"))


def _allocate_targets(
    sources_df: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over source capacity."""
    budget = volume * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    capacity = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        agg_exprs = F.sum(when(is_capped, capacity).otherwise(0)), F.sum(
            when(~is_capped, weight)
        )
        capped_words, uncapped_weight = (
            sources_df.filter(weight > 0).agg(*agg_exprs).first()
        )
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _compute_quotas(
    metadata_df: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute each source's size, target, expected copies per document and random offset."""
    weight = col("weight").cast("double")
    valid_weights_df = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_key("source").alias("source"))
        .agg(F.sum(weight).alias("weight"))
    )
    sizes_df = metadata_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = checkpoint_and_cleanup(
        sizes_df.join(valid_weights_df, "source", "left").fillna(0.0, "weight")
    )
    offset = pmod(xxhash64(lit(seed), "source"), _OFFSET_STEPS) / _OFFSET_STEPS
    return _allocate_targets(sources_df, volume, max_copies).select(
        "source",
        "source_size",
        "target",
        zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE).alias("due"),
        offset.cast(_COPIES_TYPE).alias("offset"),
    )


def _with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    packed_df = pack(
        docs,
        source=_source_key(source_col),
        size=regexp_count(coalesce(text_col, lit("")), lit(_WORD)).cast("long"),
        lot=xxhash64(lit(seed), id_col, text_col),
    )
    rows_df, metadata_df = split_working_columns(
        packed_df.withColumn("key", struct("source", "size", "lot"))
    )
    quota_lookup = Lookup(
        _compute_quotas(metadata_df, weights, volume, max_copies, seed), "source"
    )
    row_cost = col("size") + _ROW_OVERHEAD_WORDS
    prefix_sums = PrefixSums(
        quota_lookup.join(metadata_df, "key", "left"), ["due"], row_cost, ["source"]
    )
    cumulative_df = prefix_sums.over(
        quota_lookup.join(rows_df, "key", "left", history=metadata_df)
    )
    copies_sql = "floor(offset + due_before + due) - floor(offset + due_before)"
    return cumulative_df.withColumn("copies", expr(copies_sql).cast("int"))


def plan_mix(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Add ``size`` (words), the source's ``source_size`` and ``target``, and ``copies`` to emit.

    ``weights`` has the columns ``source`` and ``weight``. Supported settings are ``volume``, the
    output word count as a multiple of the input's (default 1); ``max_copies`` per document
    (default 2); ``seed``; and ``id_col``, ``text_col`` and ``source_col``. Results are
    deterministic regardless of input partitioning.

    A null source is treated like any other source. Sources with no words or no positive, finite
    weight get no copies, and duplicate weight entries are summed. Null and empty texts have size
    0, and long texts are never truncated. Ties in size are broken by a seeded hash of id and text,
    either of which may be null, and duplicate rows are sampled separately. Empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    return unpack(
        _with_copy_counts(docs, weights, **settings),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Return each input row unchanged, repeated by the ``copies`` count from ``plan_mix``."""
    exploded_copies = explode(array_repeat(lit(True), col("copies")))
    return unpack(
        _with_copy_counts(docs, weights, **settings).select("*", exploded_copies)
    )
