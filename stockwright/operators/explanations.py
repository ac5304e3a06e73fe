"""Model explanations based on perturbing one feature at a time.

Each row is exploded into one perturbed copy per feature, plus an unperturbed copy. All copies are
scored in a single pass, so a forest's tree batches are read and broadcast once regardless of the
number of features. A categorical column counts as one feature, whatever its cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_prepend,
    col,
    create_map,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from stockwright.functions.numbers import round_half_even
from stockwright.models.design import Design
from stockwright.models.linear import LinearModel
from stockwright.models.trees import TreeEnsemble
from stockwright.operators.ordering import top_n, add_global_lag
from stockwright.operators.skew import add_global_aggregates
from stockwright.operators.splits import SEED
from stockwright.session import get_shuffle_partitions
from stockwright.sources.storage import materialize

Model = LinearModel | TreeEnsemble

_BASELINE_DECIMALS = 3


def _build_perturbed_rows(
    df: DataFrame, key: str, replacements: Mapping[str, Column], merged: bool = False
) -> DataFrame:
    """Emit one copy of each row per replaced ``feature``, plus the original with a null ``feature``."""
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    feature_names = array(*map(lit, [None, *replacements]))
    if merged:
        changed_features = (
            when(~value.eqNullSafe(col(c)), c) for c, value in replacements.items()
        )
        features_to_score = array_prepend("_moved", lit(None).cast("string"))
        unchanged_features = when(
            isnull("feature"), array_except(feature_names, "_moved")
        )
        exploded_df = (
            repartitioned_df.withColumn(
                "_moved", array_compact(array(*changed_features))
            )
            .withColumn("feature", explode(features_to_score))
            .withColumn("stands_for", unchanged_features.otherwise(array("feature")))
            .drop("_moved")
        )
    else:
        exploded_df = repartitioned_df.withColumn("feature", explode(feature_names))
    return exploded_df.withColumns(
        {
            c: when(col("feature") == c, value).otherwise(col(c))
            for c, value in replacements.items()
        }
    )


def build_permuted_rows(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    seed: int = SEED,
    merged: bool = False,
) -> DataFrame:
    """Return a copy of the rows for each ``feature``, with that column's values permuted.

    Values are circularly shifted by one row in a random order, so every value is used once and,
    given at least two rows, none stays in its original row. The order depends only on the unique
    ``key`` and the seed. An additional copy, with a null ``feature``, is unperturbed.

    With ``merged``, copies whose permuted value equals the original are merged into the unperturbed
    row. The ``stands_for`` column then lists the features that each output row represents.
    """
    hashed_df = df.selectExpr(
        "*",
        f"xxhash64({seed}, {key}) AS _draw",
        f"struct({', '.join(columns)}) AS _own",
    )
    lagged_df = add_global_lag(hashed_df, ["_draw", key], "_own", "_before")
    with_last_df = add_global_aggregates(
        lagged_df, hashed_df, _last=f"max_by(_own, struct(_draw, {key}))"
    )
    shifted_df = with_last_df.selectExpr(
        *df.columns, "coalesce(_before, _last) AS _lent"
    )
    return _build_perturbed_rows(
        shifted_df, key, {c: col("_lent")[c] for c in columns}, merged
    ).drop("_lent")


def compute_permutation_importance(
    model: Model, holdout_df: DataFrame, key: str, label: str, seed: int = SEED
) -> DataFrame:
    """Rank features by the percent increase (``rise_pct``) in holdout ``rmse`` when permuted.

    Impurity importance is measured on training data and favours high-cardinality features even if
    they are noise. Here such features score near or below zero. For a binary label, the RMSE is the
    square root of the Brier score. Rows that the model cannot score are excluded, and empty input
    gives an empty result. ``rise_pct`` is null if the unperturbed error is zero. Ties are broken by
    feature name.
    """
    features = [*model.design.numeric, *model.design.levels]
    valid_df = model.design.encode(holdout_df).filter("complete AND known_levels")
    labelled_df = valid_df.dropna(subset=label).select(key, label, *features)
    permuted_df = build_permuted_rows(labelled_df, key, features, seed, merged=True)
    errors_df = materialize(
        model.predict(permuted_df, "predicted")
        .withColumn("feature", explode("stands_for"))
        .groupBy("feature")
        .agg(
            expr("count(*) AS test_rows"),
            expr(f"sqrt(avg(pow({label} - predicted, 2))) AS error"),
        )
    )
    comparison_df = add_global_aggregates(
        errors_df, unchanged="max(error) FILTER (WHERE feature IS NULL)"
    )
    importance_df = comparison_df.filter("feature IS NOT NULL").selectExpr(
        "feature",
        "test_rows",
        f"{round_half_even('error', 4)} AS rmse",
        f"{round_half_even('100 * (try_divide(error, unchanged) - 1)', 2)} AS rise_pct",
    )
    return top_n(importance_df, [desc("rise_pct"), "feature"], len(features))


def compute_baseline_values(
    design: Design, train_df: DataFrame
) -> dict[str, float | str | None]:
    """Return numeric means (to three decimals) and categorical modes (ties broken by name)."""
    means = {
        c: round(mean, _BASELINE_DECIMALS)
        for c, mean in zip(design.numeric, design.means)
    }
    if not design.levels:
        return means
    levels_df = train_df.unpivot([], list(design.levels), "feature", "level")
    counts_df = levels_df.groupBy("feature", "level").count()
    modes_df = top_n(counts_df, [desc("count"), "level"], 1, ["feature"])[
        "feature", "level"
    ]
    return means | dict.fromkeys(design.levels) | dict(modes_df.collect())


def compute_feature_effects(
    model: Model,
    df: DataFrame,
    key: str,
    baselines: Mapping[str, float | str | None],
    places: int,
) -> DataFrame:
    """Compute, per row and ``feature``, the prediction at the actual ``value`` minus the prediction
    at the value in ``baselines``, holding all other features fixed.

    ``effect`` is rounded to ``places`` decimals, and ``reason`` ranks each row's features from 1 by
    descending effect, then by name. Features interact in a forest, so effects may not be additive.
    Other columns pass through. Keys must be unique, and rows without a prediction are dropped.
    """
    value_map = create_map(
        *(item for c in baselines for item in (lit(c), col(c).cast("string")))
    )
    baseline_map = create_map(
        *(lit(item).cast("string") for pair in baselines.items() for item in pair)
    )
    replacements = {column: lit(value) for column, value in baselines.items()}
    predictions_df = model.predict(
        _build_perturbed_rows(df.withColumn("_own", value_map), key, replacements),
        "_tried",
    )
    original_prediction = (
        f"max(IF(feature IS NULL, _tried, NULL)) OVER (PARTITION BY {key})"
    )
    effects_df = predictions_df.select(
        *(column for column in df.columns if column not in baselines),
        "feature",
        expr("_own[feature] AS value"),
        baseline_map[col("feature")].alias("typical"),
        expr(f"{round_half_even(f'{original_prediction} - _tried', places)} AS effect"),
    )
    rank_window = f"PARTITION BY {key} ORDER BY effect DESC, feature"
    valid_df = effects_df.dropna(subset=["feature", "effect"])
    return valid_df.selectExpr("*", f"row_number() OVER ({rank_window}) AS reason")
