"""Candidate pair generation for MinHash buckets that are too large for all-pairs comparison.

Members are first compared with a single hub, which connects most of a near-duplicate cluster.
Buckets that still span several components use an exact prefix filter (Xiao et al. 2008): with
shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Texts whose prefix contains only unique shingles generate no candidates, regardless of bucket size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, shiftright

from stockwright.llm.frames import (
    join_aggregate,
    map_text_batches,
    checkpoint_and_cleanup,
    with_struct_fields,
)
from stockwright.llm.minhash import Similarity
from stockwright.llm.text import RaggedArray, expand_group_indices

_PARITY_WORDS = 8
# Components above this size get separate posting lists, which their own members can skip.
_LARGE_COMPONENT = 16
_NO_GROUP = -1


def build_hub_pairs(oversized_buckets: DataFrame) -> DataFrame:
    """Pair each ``node`` with its hub, the highest-ranked node it shares a ``bucket`` with.

    Nodes are ranked by the sum of ``members`` across their buckets.
    """
    node_stats = oversized_buckets.groupBy("node").agg(
        expr("struct(sum(members) AS company, node) AS hub"),
        expr("collect_list(bucket) AS buckets"),
    )
    hubs = node_stats.select("hub", explode("buckets").alias("bucket"))
    hubs = hubs.groupBy("bucket").agg(F.max("hub").alias("hub"))
    node_hubs = (
        join_aggregate(oversized_buckets, hubs, "bucket")
        .groupBy("node")
        .agg(F.max("hub").alias("hub"))
    )
    pairs = node_hubs.selectExpr(
        "least(node, hub.node) AS a", "greatest(node, hub.node) AS b"
    )
    return pairs.filter("a < b")


def find_unresolved_nodes(oversized_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes in buckets that span multiple components."""
    labeled = checkpoint_and_cleanup(
        oversized_buckets.select("node", "bucket").join(labels, "node")
    )
    buckets = labeled.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    unresolved = join_aggregate(labeled, buckets.filter("mixed"), "bucket")
    return checkpoint_and_cleanup(unresolved.select("node", "component").distinct())


def _shingles_and_parity(similarity: Similarity) -> Column:
    """Compute each text's shingle hashes and a bitmap of their count parity in 512 hash bins."""
    num_bits = 64 * _PARITY_WORDS

    def compute(texts: list[bytes]) -> tuple:
        hashes, bounds = similarity.shingle_hashes(texts)
        shingles = RaggedArray(hashes.view(np.int64), bounds)
        bins = (
            expand_group_indices(shingles.counts)[0] * num_bits
            + shingles.values % num_bits
        )
        parity = np.packbits(
            np.bincount(bins, minlength=len(texts) * num_bits) & 1
        ).view(np.int64)
        bitmaps = RaggedArray(parity, np.arange(len(texts) + 1) * _PARITY_WORDS)
        return shingles.counts, shingles.to_arrow(), bitmaps.to_arrow()

    return map_text_batches(
        compute, "size long, shingles array<long>, parity array<long>", "text"
    )


def _build_shingle_prefixes(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each member's rarest shingles; ``left`` is the maximum overlap from that one onward."""
    large_components = (
        members.groupBy("component").count().filter(f"count > {_LARGE_COMPONENT}")
    )
    shingle_sets = checkpoint_and_cleanup(
        with_struct_fields(members, _shingles_and_parity(similarity)).drop("text")
    )
    postings = shingle_sets.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        expr("count(*) AS holders"),
        expr("min(component) < max(component) AS contested"),
    )
    sorted_sets = (
        join_aggregate(postings, doc_freqs.filter("contested"), "shingle")
        .groupBy("node")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS ordered"
            )
        )
        .join(shingle_sets.drop("shingles"), "node")
    )
    sorted_sets = join_aggregate(sorted_sets, large_components, "component", "left")
    prefix_len = f"CAST(greatest(size(ordered) - floor(size * {similarity.threshold}) + 1, 0) AS INT)"
    prefixes = sorted_sets.selectExpr(
        "*", f"posexplode(slice(ordered, 1, {prefix_len})) AS (place, shingle)"
    )
    return prefixes.selectExpr(
        "shingle",
        "node",
        "component",
        f"IF(count IS NULL, {_NO_GROUP}, component) AS clan",
        "size",
        "parity",
        "CAST(size(ordered) - place AS BIGINT) AS left",
    )


def remaining_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` covering every similar pair across different components.

    ``members`` has the columns ``node``, ``component`` and ``text``.
    """
    probes = checkpoint_and_cleanup(_build_shingle_prefixes(members, similarity))
    # Index the smaller set of each pair, which allows a shorter prefix.
    index = probes.filter(similarity.reached(col("left"), col("size"), col("size")))
    index = index.withColumnsRenamed({name: f"{name}_b" for name in probes.columns[1:]})
    join_keys = ["shingle", "size_b", "clan_b"]
    posting_lists = index.groupBy(*join_keys).agg(F.max("left_b").alias("left_b"))

    size, size_b = col("size"), col("size_b")
    positional_filter = similarity.reached(least("left", "left_b"), size, size_b)
    group_filter = expr(f"clan != clan_b OR clan = {_NO_GROUP}")
    candidate_lists = probes.join(posting_lists, "shingle").filter(
        (size_b <= size) & group_filter & positional_filter
    )

    # The Hamming distance of the parity bitmaps is a lower bound on the symmetric difference size.
    hamming_dist = sum(
        expr(f"bit_count(parity[{i}] ^ parity_b[{i}])") for i in range(_PARITY_WORDS)
    )
    bitmap_filter = similarity.reached(
        shiftright(size + size_b - hamming_dist, 1), size, size_b
    )
    candidates = candidate_lists.drop("left_b").join(index, join_keys)
    pairs = candidates.filter(
        expr("component != component_b") & positional_filter & bitmap_filter
    )
    return pairs.selectExpr("least(node, node_b) AS a", "greatest(node, node_b) AS b")
