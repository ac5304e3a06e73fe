"""Near-duplicate document detection with MinHash LSH.

1. Sketch every text and collapse texts with identical shingle sets into one node.
2. Treat nodes that share an LSH band as candidates. Small buckets are expanded into all pairs;
   large buckets are resolved exactly by ``crowds``, without enumerating their pairs.
3. Filter candidates by signature agreement, then verify them on their full shingle sets. Pairs of
   high-degree nodes, such as the hub of a large bucket, are salted across all tasks.
4. Compute connected components with alternating large-star and small-star steps.

Texts are re-read only for nodes that share a bucket. A pair exactly at the similarity threshold is
missed about once in a million, and a more similar pair far less often. There are no false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from stockwright.llm.crowds import (
    build_hub_pairs,
    remaining_pairs,
    find_unresolved_nodes,
)
from stockwright.llm.frames import (
    passthrough_columns,
    join_aggregate,
    pack,
    checkpoint_and_cleanup,
    unpack,
    utf8_bytes,
    with_struct_fields,
)
from stockwright.llm.minhash import MinHash
from stockwright.operators.components import connected_components
from stockwright.operators.skew import Lookup, detect_hot_keys, salt_join_inputs
from stockwright.session import get_shuffle_partitions

# Larger buckets are handled by ``crowds``. This affects only the query plan, not the results.
_MAX_ALL_PAIRS_BUCKET_SIZE = 8
# A node's text is shuffled once per this many of its candidate pairs.
_PAIRS_PER_SHARE = 64


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    fields = {"unnamed": isnull(id_col), "id": col(id_col), "text": xxhash64(text_col)}
    return struct(*(field.alias(name) for name, field in fields.items()))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(count("*").alias("members"))
    return join_aggregate(node_buckets, bucket_sizes.filter("members > 1"), "bucket")


def _build_bucket_pairs(small: DataFrame) -> DataFrame:
    buckets = small.groupBy("bucket").agg(
        expr("sort_array(collect_list(node)) AS nodes")
    )
    exploded = buckets.selectExpr("nodes", "posexplode(nodes) AS (place, a)")
    return exploded.selectExpr(
        "a", "explode(slice(nodes, place + 2, size(nodes))) AS b"
    )


def _join_pair_endpoints(
    pairs: DataFrame, table: DataFrame, column: str, hot_nodes: DataFrame | None = None
) -> DataFrame:
    """Join ``column`` onto both endpoints of each pair, salting the join for ``hot_nodes``.

    The salted join uses a fixed partition count: near-duplicates produce so few shuffle bytes that
    adaptive query execution would coalesce their partitions rather than split them.
    """
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    for endpoint, other_endpoint in ("ab", "ba"):
        nodes = table.selectExpr(
            f"node AS {endpoint}", f"{column} AS {column}_{endpoint}"
        )
        if hot_nodes is None:
            pairs = pairs.join(nodes, endpoint)
        else:
            salted_inputs = salt_join_inputs(
                pairs,
                nodes,
                hot_nodes.withColumnRenamed("node", endpoint),
                other_endpoint,
            )
            pairs, nodes = (
                df.repartition(num_partitions, endpoint, "_salt")
                for df in salted_inputs
            )
            pairs = pairs.join(nodes.hint("merge"), [endpoint, "_salt"]).drop("_salt")
    return pairs


def _verify_candidate_pairs(
    candidates: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = checkpoint_and_cleanup(candidates.distinct())
    hot_nodes = detect_hot_keys(
        pairs.selectExpr("explode(array(a, b)) AS node"), "node", _PAIRS_PER_SHARE
    )
    with_signatures = _join_pair_endpoints(
        pairs, candidate_docs, "signature", hot_nodes
    )
    likely_pairs = with_signatures.filter(
        minhash.agree("signature_a", "signature_b")
    ).select("a", "b")
    is_similar = minhash.similarity.confirms("text_a", "text_b")
    return checkpoint_and_cleanup(
        _join_pair_endpoints(likely_pairs, candidate_docs, "text", hot_nodes)
        .filter(is_similar)
        .select("a", "b")
    )


def _merge_components(table: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``component`` labels that are connected by ``edges``."""
    label_mapping = connected_components(edges, "a", "b").toDF("component", "merged")
    joined = table.join(label_mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares a bucket with another node."""
    shared_buckets = checkpoint_and_cleanup(_find_shared_buckets(nodes))
    is_large_bucket = col("members") > _MAX_ALL_PAIRS_BUCKET_SIZE
    candidate_nodes = shared_buckets.select("node").distinct()
    candidate_nodes = checkpoint_and_cleanup(
        nodes.select("key", "node", "signature").join(candidate_nodes, "node")
    )
    candidate_texts = texts.join(
        Lookup(candidate_nodes.select("key", "node"), "key").table, "key"
    )
    candidate_docs = checkpoint_and_cleanup(
        candidate_texts.dropDuplicates(["node"])
        .join(candidate_nodes, "node")
        .drop("key")
    )

    pairs = _build_bucket_pairs(shared_buckets.filter(~is_large_bucket)).union(
        build_hub_pairs(shared_buckets.filter(is_large_bucket))
    )
    initial_labels = candidate_nodes.selectExpr("node", "node AS component")
    labels = checkpoint_and_cleanup(
        _merge_components(
            initial_labels, _verify_candidate_pairs(pairs, candidate_docs, minhash)
        )
    )
    unresolved_nodes = find_unresolved_nodes(
        shared_buckets.filter(is_large_bucket), labels
    )
    if unresolved_nodes.isEmpty():
        return labels

    unresolved_docs = checkpoint_and_cleanup(
        candidate_docs.join(unresolved_nodes, "node")
    )
    extra_edges = _verify_candidate_pairs(
        remaining_pairs(unresolved_docs.drop("signature"), minhash.similarity),
        unresolved_docs,
        minhash,
    )
    component_edges = _join_pair_endpoints(extra_edges, labels, "component").select(
        "component_a", "component_b"
    )
    return _merge_components(labels, component_edges.toDF("a", "b"))


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and its group's lowest key as ``keeper``."""
    texts = docs.select(
        _row_key(id_col, text_col).alias("key"), utf8_bytes(text_col).alias("text")
    )
    sketches = checkpoint_and_cleanup(
        with_struct_fields(texts, minhash.sketch("text")).drop("text")
    )
    nodes = (
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            first("buckets").alias("buckets"),
            first("signature").alias("signature"),
        )
    )
    nodes = checkpoint_and_cleanup(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    labelled = nodes.join(_find_components(nodes, texts, minhash), "node", "left")
    labelled = labelled.selectExpr(
        "fingerprint", "key", "coalesce(component, node) AS component"
    )
    labelled = checkpoint_and_cleanup(labelled)
    canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("keeper"))
    canonical_by_fingerprint = join_aggregate(
        labelled, canonical_keys, "component"
    ).select("fingerprint", "keeper")
    joined = sketches.join(canonical_by_fingerprint, "fingerprint", "left")
    return joined.select("key", "size", coalesce("keeper", "key").alias("keeper"))


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id
    in the group) and ``kept`` (whether this is the group's canonical document).

    Texts are compared in full, regardless of length. A text that is null or has no words forms its
    own group. Null ids sort last. Different texts with the same id are separate documents, ordered
    by text hash, and duplicate rows get identical results. Empty input gives empty output, and
    other input columns are ignored.
    """
    return _assign_duplicate_groups(docs, minhash, id_col, text_col).selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "keeper.id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that ``near_duplicate_groups`` marks as kept."""
    key_counts = (
        _assign_duplicate_groups(docs, minhash, id_col, text_col)
        .groupBy("key", "keeper")
        .count()
    )
    duplicate_keys = key_counts.filter("key != keeper OR count > 1")
    duplicate_keys = checkpoint_and_cleanup(
        duplicate_keys.selectExpr("key", "key = keeper AS keep_one")
    )
    packed = pack(docs, key=_row_key(id_col, text_col))
    packed = packed.join(Lookup(duplicate_keys, "key").table, "key", "left")
    unique_rows = unpack(packed.filter("keep_one IS NULL"))
    if duplicate_keys.filter("keep_one").isEmpty():
        return unique_rows
    row_struct = struct(*passthrough_columns(packed))
    deduplicated = (
        packed.filter("keep_one")
        .groupBy("key")
        .agg(min_by(row_struct, to_json(row_struct)).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))
