"""SKU segmentation job and reports on clustering and slotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import baskets, inventory, segments
from stockwright.session import run_concurrently
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Results, publish_results, read_input


def build_segment_results(sku_profile: DataFrame, basket_lines: DataFrame) -> Results:
    """Select k, label the SKU segments, and mine association rules from the baskets."""
    basket_items = baskets.get_distinct_basket_items(basket_lines)
    (clustered, diagnostics), pair_support = run_concurrently(
        sku_profile.sparkSession,
        lambda: segments.learn_segments(sku_profile),
        lambda: materialize(baskets.compute_pair_support(basket_items)),
    )
    centers = segments.cluster_centers(clustered)
    rules = baskets.filter_rules_by_lift(baskets.build_association_rules(pair_support))
    return {
        "SKU_Segments": segments.label_segments(clustered, centers),
        "Cluster_Centers": centers,
        "k_Diagnostics": diagnostics,
        "Association_Rules": baskets.get_top_rules(rules),
        "details/Segment_Sizes": segments.segment_sizes(centers),
        "details/Strong_Rules": rules,
    }


def segment_and_mine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish SKU segments and association rules, and return each SKU with its segment."""
    results = build_segment_results(
        read_input(spark, input_dir, "sku_profile"),
        read_input(spark, input_dir, "basket_lines"),
    )
    return publish_results(results, output_dir)["SKU_Segments"]


def _load_scaled_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return segments.scaled_profile(read_input(spark, input_dir, "sku_profile"))


def standardize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize the four SKU profile features to z-scores."""
    return _load_scaled_profile(spark, input_dir).select("sku_id", *segments.SCALED)


def kmeans_segments(spark: SparkSession, input_dir: str, k: int = 4) -> DataFrame:
    """Assign each SKU to one of ``k`` clusters and report its distance to the centroid."""
    clustered = segments.kmeans_segments(_load_scaled_profile(spark, input_dir), k)
    return clustered.select("sku_id", "cluster", "distance")


def k_diagnostics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for 2 to 7 clusters and flag the best k."""
    return segments.k_diagnostics(_load_scaled_profile(spark, input_dir))[0]


def slotting_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign storage zones and cycle count frequencies by segment, ABC class and item affinity."""
    basket_items = baskets.get_distinct_basket_items(
        read_input(spark, input_dir, "basket_lines")
    )
    (clustered, _), abc_classes, colocation_groups = run_concurrently(
        spark,
        lambda: segments.learn_segments(read_input(spark, input_dir, "sku_profile")),
        lambda: inventory.build_pareto_curve(read_input(spark, input_dir, "skus")),
        lambda: baskets.find_colocation_groups(
            baskets.find_affinity_pairs(basket_items)
        ),
    )
    labeled_skus = segments.label_segments(
        clustered, segments.cluster_centers(clustered)
    )
    return segments.slotting_plan(labeled_skus, abc_classes, colocation_groups)
