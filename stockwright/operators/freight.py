"""Freight cost models: OLS with inference and diagnostics, a random forest, and lane quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockwright.functions.distributions import t_quantile, with_f_pvalue, with_t_pvalue
from stockwright.functions.normality import with_jarque_bera, with_omnibus
from stockwright.functions.numbers import (
    is_complete_row,
    double,
    flush_to_zero,
    round_half_even,
    whole,
)
from stockwright.models.linear import LeastSquaresFit, LinearModel, fit_least_squares
from stockwright.models.trees import Cases, ForestSettings, TreeEnsemble, fit_forest
from stockwright.operators.bands import COVERAGE, error_margins
from stockwright.operators.ordering import add_global_lag
from stockwright.operators.skew import join_lookup
from stockwright.session import get_shuffle_partitions, create_small_dataframe
from stockwright.sources.schemas import COST_FACTORS, get_categorical_columns, numeric
from stockwright.sources.storage import materialize

COST_COLUMN = "total_cost_inr"
NUMERIC_FEATURES = numeric(COST_FACTORS)
CATEGORICAL_FEATURES = get_categorical_columns(COST_FACTORS)
FOREST = ForestSettings(trees=400, min_leaf=4, features_per_split="all")


def clean_invoices(freight_df: DataFrame) -> DataFrame:
    """Drop invoices with a missing cost or cost factor, and remove exact duplicates."""
    return freight_df.filter(
        is_complete_row([COST_COLUMN, *NUMERIC_FEATURES], CATEGORICAL_FEATURES)
    ).distinct()


def fit_freight_regression(train_df: DataFrame) -> LeastSquaresFit:
    """Fit an OLS regression of cost on numeric features and vehicle and region dummy variables."""
    return fit_least_squares(
        train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, COST_COLUMN
    )


def fit_freight_forest(
    train_df: DataFrame, settings: ForestSettings = FOREST
) -> TreeEnsemble:
    """Fit a random forest on the same features as the regression."""
    return fit_forest(
        train_df,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        COST_COLUMN,
        "shipment_id",
        settings,
    )


def summarize_ols_coefficients(spark: SparkSession, fit: LeastSquaresFit) -> DataFrame:
    """Return coefficients in rupees with standard errors, 95% confidence intervals and significance."""
    dof = fit.residual_dof
    margin_of_error = f"{double(t_quantile(spark, 0.975, max(dof, 1)))} * std_error"
    coefficients_df = create_small_dataframe(
        spark,
        zip(fit.terms, fit.estimates, fit.std_errors),
        "term string, estimate double, std_error double",
    ).selectExpr("*", "try_divide(estimate, std_error) AS t_stat")
    return with_t_pvalue(coefficients_df, "t_stat", str(dof), "p").selectExpr(
        "term AS driver",
        f"{round_half_even('estimate', 1)} AS coefficient_inr",
        "std_error",
        "t_stat",
        f"{round_half_even('p', 4)} AS p_value",
        f"estimate - {margin_of_error} AS ci_low",
        f"estimate + {margin_of_error} AS ci_high",
        f"IF({round_half_even('p', 4)} < 0.05D, 'Yes', 'No') AS significant_5pct",
    )


def _compute_residuals(
    train_df: DataFrame, fit: LeastSquaresFit, *passthrough_cols: str
) -> DataFrame:
    return fit.model.predict(train_df, "fitted").selectExpr(
        *passthrough_cols, f"{COST_COLUMN} - fitted AS error"
    )


def compute_ols_fit_stats(train_df: DataFrame, fit: LeastSquaresFit) -> DataFrame:
    """Compute R-squared, the F-test, log-likelihood, AIC and BIC on the training data."""
    num_terms = len(fit.terms)
    sums_df = _compute_residuals(train_df, fit, COST_COLUMN).selectExpr(
        "count(*) AS n",
        "sum(error * error) AS sse",
        f"var_pop({COST_COLUMN}) * count(*) AS sst",
    )
    stats_df = sums_df.selectExpr(
        "n",
        f"{num_terms - 1}L AS df_model",
        f"n - {num_terms} AS df_resid",
        "1 - try_divide(sse, sst) AS r2",
        "1 - try_divide((1 - r2) * (n - 1), df_resid) AS adj_r2",
        "try_divide((sst - sse) / df_model, try_divide(sse, df_resid)) AS f_stat",
        "-n / 2 * (ln(try_divide(2 * pi() * sse, n)) + 1) AS likelihood",
    )
    return with_f_pvalue(stats_df, "f_stat", "df_model", "df_resid", "p").selectExpr(
        "* EXCEPT (likelihood, p)",
        f"{flush_to_zero('p')} AS f_p_value",
        "likelihood AS log_likelihood",
        f"2 * {num_terms} - 2 * likelihood AS aic",
        f"{num_terms} * ln(n) - 2 * likelihood AS bic",
    )


def compute_ols_diagnostics(
    train_df: DataFrame,
    fit: LeastSquaresFit,
    order_by: Sequence[str] = ("shipment_id",),
) -> DataFrame:
    """Test the residuals for normality, and for serial correlation when sorted by ``order_by``."""
    residuals_df = add_global_lag(
        _compute_residuals(train_df, fit, *order_by), order_by, "error", "previous"
    )
    moments_df = residuals_df.selectExpr(
        "count(*) AS n",
        "skewness(error) AS skew",
        "kurtosis(error) + 3 AS kurtosis",
        "try_divide(sum(pow(error - previous, 2)), sum(error * error)) AS durbin_watson",
    )
    return (
        with_omnibus(with_jarque_bera(moments_df))
        .selectExpr("* EXCEPT (n, durbin_watson)", "durbin_watson")
        .withColumn("condition_number", lit(fit.condition_number).cast("double"))
    )


def quote_lanes(
    lanes_df: DataFrame, ols: LinearModel, forest: TreeEnsemble | None = None
) -> DataFrame:
    """Add each lane's ``status`` and quotes in whole rupees (null unless the status is "quoted").

    Lanes are encoded with the training levels, so one lane never affects the quote of another.
    """
    quotes_df = ols.predict(lanes_df, "cost").selectExpr(
        "* EXCEPT (complete, known_levels, cost)",
        """CASE WHEN NOT complete THEN 'incomplete'
                WHEN NOT known_levels THEN 'unseen_level'
                ELSE 'quoted' END AS status""",
        f"{whole('cost')} AS OLS_quote_inr",
    )
    return (
        quotes_df
        if forest is None
        else to_forest_quotes(forest.predict(*build_lane_scoring_input(quotes_df)))
    )


def build_lane_scoring_input(lanes_df: DataFrame) -> Cases:
    """Build a forest prediction request, repartitioning the lanes for parallel scoring."""
    return Cases(
        lanes_df.repartition(get_shuffle_partitions(lanes_df.sparkSession), "lane"),
        "cost",
    )


def to_forest_quotes(predictions_df: DataFrame) -> DataFrame:
    """Convert the predictions for ``build_lane_scoring_input`` to quotes in whole rupees."""
    return predictions_df.selectExpr(
        "* EXCEPT (cost)", f"{whole('cost')} AS RF_quote_inr"
    )


def compute_quote_intervals(
    lanes_df: DataFrame, holdout_df: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Return each lane's quote with a prediction interval at the given ``coverage``.

    Both DataFrames must contain ``cost`` predicted by the same model, which must not have been
    trained on ``holdout_df``. Margins are calibrated per vehicle type. The interval is null if the
    lane has no quote, or if its vehicle type has too few holdout invoices.
    """
    residuals_df = holdout_df.selectExpr(
        "vehicle_type", "shipment_id", f"{COST_COLUMN} - cost AS error"
    )
    margins_df = error_margins(residuals_df, "vehicle_type", "shipment_id", coverage)
    quotes_df = materialize(lanes_df.select("lane", "vehicle_type", "cost"))
    return join_lookup(
        quotes_df, margins_df, "vehicle_type", "lane", "left"
    ).selectExpr(
        "lane",
        "vehicle_type",
        f"{whole('cost')} AS quote_inr",
        f"{whole('cost + below')} AS low_inr",
        f"{whole('cost + above')} AS high_inr",
        "coalesce(held_out_rows, 0) AS held_out_rows",
    )
