"""Demand forecasting job and reports on demand series and forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.numbers import round_half_even
from stockwright.models import holt_winters
from stockwright.models.trees import BoostingSettings
from stockwright.operators import demand as series
from stockwright.operators import evaluation, forecasting
from stockwright.operators.demand import SERIES_KEYS
from stockwright.operators.forecasting import BOOSTING
from stockwright.session import run_concurrently
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Results, publish_results, read_input


def build_forecasting_results(
    demand: DataFrame, settings: BoostingSettings = BOOSTING
) -> Results:
    """Backtest both models and forecast with Holt-Winters, regardless of which scores better."""
    weekly_demand = materialize(
        series.get_current_demand(demand).drop("week_start", "loaded_at")
    )
    (backtest, booster), forecast = run_concurrently(
        demand.sparkSession,
        lambda: forecasting.backtest(weekly_demand, settings=settings),
        lambda: materialize(holt_winters.holt_winters_forecast(weekly_demand)),
    )
    backtest = materialize(backtest)
    return {
        "Model_Comparison": evaluation.forecast_accuracy(
            backtest, forecasting.MODELS, SERIES_KEYS
        ),
        "Backtest_26wk": backtest,
        "Forecast_12wk": holt_winters.forecast_band(forecast, *SERIES_KEYS),
        "GB_Feature_Importance": booster.feature_importance(demand.sparkSession),
        "details/Short_Series": series.audit_series(demand).filter(
            "status != 'backtest'"
        ),
    }


def forecast_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Publish the forecasting results and return the 12-week forecast with its 95% interval."""
    results = build_forecasting_results(
        read_input(spark, input_dir, "demand"), settings
    )
    return publish_results(results, output_dir)["Forecast_12wk"]


def _load_weekly_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    raw_demand = read_input(spark, input_dir, "demand").drop("week_start")
    return series.get_current_demand(raw_demand).drop("loaded_at")


def demand_series_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each series' gaps and restatements, and whether it has enough history to model."""
    return series.audit_series(read_input(spark, input_dir, "demand"))


def recent_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest ten weeks of each series, for display alongside its forecast."""
    weekly_demand = series.get_current_demand(read_input(spark, input_dir, "demand"))
    return series.get_latest_weeks(weekly_demand.drop("loaded_at"), 10)


def demand_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lag, rolling mean and seasonal features for the gradient boosting model."""
    return series.build_demand_features(_load_weekly_demand(spark, input_dir))


def holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label the last 26 weeks of each series as test and the earlier weeks as train."""
    return series.holdout_split(_load_weekly_demand(spark, input_dir)).selectExpr(
        *SERIES_KEYS, "week_no", "demand_cartons", "rows_from_end", "split"
    )


def holt_winters_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the fitted smoothing weights and initial states of each series."""
    parameters = holt_winters.holt_winters_fit(_load_weekly_demand(spark, input_dir))
    return publish_results({"Holt_Winters_Parameters": parameters}, output_dir)[
        "Holt_Winters_Parameters"
    ]


def holt_winters_fitted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly one-step-ahead predictions and states using the default smoothing weights."""
    return holt_winters.holt_winters_fitted(
        _load_weekly_demand(spark, input_dir), holt_winters.DEFAULT_WEIGHTS
    )


def holt_winters_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast 12 weeks with prediction intervals, using default (unfitted) smoothing weights."""
    weekly_demand = _load_weekly_demand(spark, input_dir)
    forecast = holt_winters.holt_winters_forecast(
        weekly_demand, holt_winters.DEFAULT_WEIGHTS
    )
    return holt_winters.forecast_band(forecast, *SERIES_KEYS)


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute holdout errors for two naive baselines, as a benchmark for each series' model."""
    baselines = {name: name for name in ("seasonal_naive", "last_value")}
    backtest = series.backtest_baselines(_load_weekly_demand(spark, input_dir))
    return evaluation.forecast_accuracy(backtest, baselines, SERIES_KEYS)


def build_backtest_table(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = BOOSTING
) -> DataFrame:
    """Return actuals and both models' predictions for the last 26 weeks of each series."""
    return forecasting.backtest(
        _load_weekly_demand(spark, input_dir), settings=settings
    )[0]


def compute_demand_feature_importance(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = BOOSTING
) -> DataFrame:
    """Rank the features of the backtest's gradient boosting model by importance."""
    train = forecasting.backtest_rows(_load_weekly_demand(spark, input_dir)).filter(
        "split = 'train'"
    )
    return forecasting.fit_demand_booster(train, settings=settings).feature_importance(
        spark
    )


def build_recursive_boosted_forecast(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = BOOSTING
) -> DataFrame:
    """Forecast 12 weeks recursively, feeding the boosted model's predictions back as inputs."""
    weekly_demand = materialize(_load_weekly_demand(spark, input_dir))
    booster = forecasting.fit_demand_booster(
        series.build_demand_features(weekly_demand), settings=settings
    )
    return forecasting.recursive_forecast(weekly_demand, booster).selectExpr(
        *SERIES_KEYS,
        "step",
        "week_no",
        f"{round_half_even('forecast', 1)} AS forecast_cartons",
    )


def winner_forecast(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = BOOSTING
) -> DataFrame:
    """Forecast 12 weeks with prediction intervals, using each series' best backtest model."""
    return forecasting.winner_forecast(
        _load_weekly_demand(spark, input_dir), settings=settings
    )
