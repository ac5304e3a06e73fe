"""Shipment delay prediction: input validation, training of the two classifiers, and scoring."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, expr, lit

from stockwright.functions.numbers import is_complete_row, round_half_even
from stockwright.models.design import Design
from stockwright.models.linear import LinearModel, fit_logistic
from stockwright.models.trees import (
    Cases,
    ForestSettings,
    TreeEnsemble,
    fit_forest,
    sample_forest_rows,
)
from stockwright.operators.evaluation import classification_metrics
from stockwright.operators.explanations import (
    compute_feature_effects,
    compute_baseline_values,
)
from stockwright.operators.ordering import top_n
from stockwright.session import (
    map_concurrently,
    get_shuffle_partitions,
    create_small_dataframe,
)
from stockwright.sources.schemas import (
    SHIPMENT_FEATURES,
    get_categorical_columns,
    numeric,
)
from stockwright.sources.storage import materialize

NUMERIC_FEATURES = numeric(SHIPMENT_FEATURES)
CATEGORICAL_FEATURES = get_categorical_columns(SHIPMENT_FEATURES)
FOREST_SETTINGS = ForestSettings(
    trees=400, min_leaf=5, features_per_split="sqrt", max_rows=1_000_000
)

WATCHLIST_COLUMNS = (
    "rank",
    "shipment_id",
    "distance_km",
    "weather",
    "carrier",
    "border_toll_halts",
    "festival_window",
    "delay_risk",
)


def prepare_shipments(shipments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the shipment ID, features, label and ``extra_columns``, and drop duplicates."""
    return shipments.selectExpr(
        "shipment_id", *SHIPMENT_FEATURES, "delayed", *extra_columns
    ).distinct()


def filter_labelled_shipments(shipments: DataFrame) -> DataFrame:
    """Keep the shipments usable for training: those with complete features and a 0/1 label."""
    return shipments.filter(
        f"delayed IN (0, 1) AND {is_complete_row(NUMERIC_FEATURES, CATEGORICAL_FEATURES)}"
    )


def validate_shipments(shipments: DataFrame) -> DataFrame:
    """Deduplicate shipments and add ``copies``, ``reason`` (first invalid column) and ``status``."""
    checks = {
        column: (
            is_complete_row([column])
            if column in NUMERIC_FEATURES
            else is_complete_row([], [column])
        )
        for column in SHIPMENT_FEATURES
    }
    reason_clauses = " ".join(
        f"WHEN NOT {check} THEN '{column}'" for column, check in checks.items()
    )
    return (
        shipments.groupBy(*shipments.columns)
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            "*",
            f"CASE {reason_clauses} WHEN delayed NOT IN (0, 1) THEN 'delayed' END AS reason",
        )
        .selectExpr(
            "*",
            """CASE WHEN reason IS NOT NULL THEN 'rejected'
                    WHEN delayed IS NULL THEN 'live'
                    ELSE 'history' END AS status""",
        )
    )


def encode_delay_features(shipments: DataFrame) -> DataFrame:
    """Standardize and encode complete shipments using a design fitted on the labelled ones."""
    shipments = materialize(shipments)
    design = Design.fit(
        filter_labelled_shipments(shipments), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    return (
        design.encode(shipments)
        .filter(f"complete AND {design.rows} > 0")
        .selectExpr(
            "shipment_id",
            *design.z_columns(),
            f"CAST(array({', '.join(design.indicators())}) AS ARRAY<INT>) AS indicators",
            "known_levels",
        )
    )


def fit_delay_logistic(history: DataFrame, c: float = 1.0) -> LinearModel:
    """Fit an L2 logistic regression on standardized numeric features and unscaled indicators."""
    return fit_logistic(history, NUMERIC_FEATURES, CATEGORICAL_FEATURES, "delayed", c)


def compute_odds_ratios(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Compute delay odds ratios per categorical level and per numeric standard deviation."""
    effects = (
        zip(model.design.terms, model.coefficients[1:]) if model.coefficients else []
    )
    sorted_effects = sorted(effects, key=lambda effect: -effect[1])
    return create_small_dataframe(
        spark, sorted_effects, "feature string, effect double"
    ).selectExpr("feature", f"{round_half_even('exp(effect)', 3)} AS odds_ratio")


def fit_delay_forest(
    history: DataFrame, settings: ForestSettings = FOREST_SETTINGS
) -> TreeEnsemble:
    """Fit a random forest that predicts the probability of a delay.

    Fully grown trees scale with their training set, so training uses at most ``settings.max_rows``
    labelled shipments. Weather and carrier levels come from the full history, so the cap affects
    neither which shipments are scored nor which features are listed.
    """
    return fit_forest(
        history,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        "delayed",
        "shipment_id",
        settings,
    )


def compute_level_coverage(
    shipments: DataFrame, history: DataFrame, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Report how well a forest trained on ``history`` covers each weather and carrier level.

    For each ``feature`` and ``level``, returns the ``shipments`` count, the ``history_rows`` with
    their ``delayed_share``, and the sampled ``fitted_rows``. ``status`` is "unseen" if the level is
    absent from history (its shipments are not scored), "thin" if it has too few sampled rows to
    fill a leaf, and "learned" otherwise. Raise ``max_rows`` if levels with ample history are thin.
    """
    datasets = {
        "book": shipments,
        "history": history,
        "fitted": sample_forest_rows(history, "shipment_id", settings),
    }
    tagged_dfs = (
        df.select(lit(name).alias("side"), "delayed", *CATEGORICAL_FEATURES)
        for name, df in datasets.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .unpivot(["side", "delayed"], list(CATEGORICAL_FEATURES), "feature", "level")
        .filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(
            expr("count_if(side = 'book') AS shipments"),
            expr("count_if(side = 'history') AS history_rows"),
            expr("avg(delayed) FILTER (WHERE side = 'history') AS delayed_share"),
            expr("count_if(side = 'fitted') AS fitted_rows"),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN history_rows = 0 THEN 'unseen'
                     WHEN fitted_rows < {settings.min_leaf} THEN 'thin'
                     ELSE 'learned' END AS status""",
        )
    )


def build_shipment_scoring_input(shipments: DataFrame) -> Cases:
    """Build a prediction request, repartitioning the shipments for parallel scoring."""
    return Cases(
        shipments.repartition(
            get_shuffle_partitions(shipments.sparkSession), "shipment_id"
        ),
        "risk",
    )


def to_delay_risks(predictions: DataFrame) -> DataFrame:
    """Replace ``risk`` with a ``scored`` flag and the rounded ``delay_risk``.

    Expects the predictions for a request from ``build_shipment_scoring_input``.
    """
    return predictions.selectExpr(
        "* EXCEPT (risk)",
        "risk IS NOT NULL AS scored",
        f"{round_half_even('risk', 3)} AS delay_risk",
    )


def score_shipments(forest: TreeEnsemble, shipments: DataFrame) -> DataFrame:
    """Add ``delay_risk`` and a ``scored`` flag to each shipment."""
    return to_delay_risks(forest.predict(*build_shipment_scoring_input(shipments)))


def _get_riskiest_shipments(scored: DataFrame, n: int) -> DataFrame:
    return top_n(scored, [desc("delay_risk"), "shipment_id"], n).filter("scored")


def build_risk_watchlist(scored: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` shipments with the highest rounded risk."""
    return _get_riskiest_shipments(scored, n).selectExpr(*WATCHLIST_COLUMNS)


def explain_watchlist(
    forest: TreeEnsemble, shipments: DataFrame, history: DataFrame, n: int = 15
) -> DataFrame:
    """Compute each feature's contribution to the risk of each watchlist shipment.

    ``effect`` is the drop in risk when that feature alone is set to its baseline value from
    ``history``, the forest's training data. ``reason`` 1 is the largest contributor.
    """
    riskiest = _get_riskiest_shipments(score_shipments(forest, shipments), n)
    watchlist = materialize(
        riskiest.select("rank", "shipment_id", "delay_risk", *SHIPMENT_FEATURES)
    )
    baseline_values = compute_baseline_values(forest.design, history)
    return compute_feature_effects(
        forest, watchlist, "shipment_id", baseline_values, places=3
    )


def compute_walk_forward_scores(history: DataFrame, period_column: str) -> DataFrame:
    """Score each period in ``period_column`` with a logistic model fitted only on earlier periods.

    Periods are skipped until the training data contains both labels. Rows with a level unseen in
    training get a null ``score``.
    """
    history = materialize(history)
    labels_by_period = sorted(
        history.groupBy(period_column).agg(collect_set("delayed")).collect()
    )
    seen_labels, periods = set(), []
    for period_start, period_labels in labels_by_period:
        if seen_labels == {0, 1}:
            periods.append(period_start)
        seen_labels |= set(period_labels)

    def score_period(period_start: date) -> DataFrame:
        model = fit_delay_logistic(history.filter(col(period_column) < period_start))
        scored = model.predict(
            history.filter(col(period_column) == period_start), "score"
        )
        return scored.select(period_column, lit(model.design.rows), "delayed", "score")

    spark = history.sparkSession
    empty_df = create_small_dataframe(
        spark, [], f"{period_column} date, train_rows bigint, label int, score double"
    )
    return reduce(
        DataFrame.union, map_concurrently(spark, score_period, periods), empty_df
    )


def evaluate_model_by_quarter(shipments: DataFrame) -> DataFrame:
    """Compute metrics for each calendar quarter using a model trained on all earlier quarters."""
    quarter_expr = "trunc(date(dispatched_at), 'quarter') AS quarter_start"
    history = filter_labelled_shipments(prepare_shipments(shipments, quarter_expr))
    scores = materialize(compute_walk_forward_scores(history, "quarter_start"))
    metrics = classification_metrics(scores.dropna(), "quarter_start", places=None)
    return (
        scores.groupBy("quarter_start", "train_rows")
        .agg(
            expr("count(score) AS scored_rows"),
            expr("count_if(score IS NULL) AS unseen_rows"),
            expr("avg(label) FILTER (WHERE score IS NOT NULL) AS delayed_share"),
            expr("avg(score) AS mean_risk"),
        )
        .join(
            metrics["quarter_start", "precision", "recall", "ROC_AUC"],
            "quarter_start",
            "left",
        )
    )
