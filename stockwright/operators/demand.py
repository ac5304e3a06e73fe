"""Weekly demand series: deduplication, data quality audits, train/test splits and features.

Restatements can add any number of rows to a series, so loads are first deduplicated to one row per
week using partial aggregation. Each series is then bounded at 52 rows per year, which makes it safe
to use as a window partition or to collect into an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from stockwright.operators.ordering import top_n

SERIES_KEYS = ("series_id",)
SEASON_LENGTH = 52
HOLDOUT_WEEKS = 26
FORECAST_HORIZON = 12
LAGS = (1, 2, 4, 13, 52)
ROLLING_WINDOW_SIZES = (4, 13)

LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_MEAN_FEATURES = tuple(f"roll_mean_{size}" for size in ROLLING_WINDOW_SIZES)
FLAG_FEATURES = ("promo_flag", "festival_flag")
FEATURES = (*LAG_FEATURES, *ROLLING_MEAN_FEATURES, "sin_w", "cos_w", *FLAG_FEATURES)

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _series_window_sql(keys: Sequence[str], frame: str = "") -> str:
    """Build an OVER clause with shared partitioning and ordering, so windows reuse one shuffle and sort."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY week_no {frame})"


def latest_loads(demand: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the most recently loaded record per series and week, even if its demand is null."""
    group_keys = [*keys, "week_no"]
    value_cols = [column for column in demand.columns if column not in group_keys]
    return demand.groupBy(*group_keys).agg(
        *(expr(f"max_by({c}, loaded_at) AS {c}") for c in value_cols)
    )


def get_current_demand(
    demand: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the weeks whose latest load has non-null demand. Missing weeks are not imputed."""
    return latest_loads(demand, keys).filter("demand_cartons IS NOT NULL")


def audit_series(demand: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Report restatements and gaps per series, and whether it has enough history to model."""
    weekly_df = demand.groupBy(*keys, "week_no").agg(
        expr("count(*) AS raw_rows"),
        expr("min(loaded_at) < max(loaded_at) AS restated"),
        expr("IF(max_by(demand_cartons, loaded_at) IS NULL, NULL, week_no) AS usable"),
    )
    prev_usable_week = f"max(usable) {_series_window_sql(keys, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    return (
        weekly_df.selectExpr("*", f"usable - {prev_usable_week} - 1 AS gap")
        .groupBy(*keys)
        .agg(
            expr("sum(raw_rows) AS raw_rows"),
            expr("count_if(restated) AS restated_weeks"),
            expr("count(usable) AS weeks"),
            expr("min(usable) AS first_week"),
            expr("max(usable) AS last_week"),
            expr("coalesce(sum(gap), 0) AS missing_weeks"),
            expr("coalesce(max(gap), 0) AS longest_gap"),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN weeks >= {2 * SEASON_LENGTH + HOLDOUT_WEEKS} THEN 'backtest'
                     WHEN weeks >= {2 * SEASON_LENGTH} THEN 'forecast_only'
                     ELSE 'too_short' END AS status""",
        )
    )


def add_lag_features(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_k``, the demand ``k`` rows earlier."""
    return weekly_df.selectExpr(
        "*",
        *(
            f"lag(demand_cartons, {lag}) {_series_window_sql(keys)} AS lag_{lag}"
            for lag in lags
        ),
    )


def add_rolling_mean_features(
    weekly_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window_sizes: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> DataFrame:
    """Add ``roll_mean_w``, the mean of the previous ``w`` rows; null until the window is full."""
    mean_exprs = []
    for size in window_sizes:
        window = _series_window_sql(
            keys, f"ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING"
        )
        has_full_window = f"row_number() {_series_window_sql(keys)} > {size}"
        mean_exprs.append(
            f"IF({has_full_window}, avg(demand_cartons) {window}, NULL) AS roll_mean_{size}"
        )
    return weekly_df.selectExpr("*", *mean_exprs)


def add_seasonal_features(
    weekly_df: DataFrame, period: int = SEASON_LENGTH
) -> DataFrame:
    """Add the position in the season (not the calendar week) and its sine/cosine encoding."""
    position = f"pmod(week_no, {period})"
    angle = f"2 * pi() * {position} / {period}"
    return weekly_df.selectExpr(
        "*",
        f"int({position}) AS week_of_year",
        f"sin({angle}) AS sin_w",
        f"cos({angle}) AS cos_w",
    )


def add_forecast_features(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add all features for the boosted forecaster, null where the history is too short."""
    return add_seasonal_features(
        add_rolling_mean_features(add_lag_features(weekly_df, keys), keys)
    )


def build_demand_features(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build features and drop rows with nulls. Dropped rows still contribute to later lags and means."""
    return (
        add_forecast_features(weekly_df, keys)
        .selectExpr(
            *keys,
            "week_no",
            "demand_cartons",
            *FLAG_FEATURES,
            *LAG_FEATURES,
            *ROLLING_MEAN_FEATURES,
            "week_of_year",
            "sin_w",
            "cos_w",
        )
        .dropna()
    )


def holdout_split(
    weekly_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    holdout: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Add ``series_rows``, ``rows_from_end`` and ``split``; the last ``holdout`` rows are the test set."""
    series_length = f"count(*) {_series_window_sql(keys, _UNBOUNDED_FRAME)}"
    return weekly_df.selectExpr(
        "*",
        f"{series_length} AS series_rows",
        f"int({series_length} - row_number() {_series_window_sql(keys)} + 1) AS rows_from_end",
    ).selectExpr("*", f"IF(rows_from_end <= {holdout}, 'test', 'train') AS split")


def backtest_baselines(
    weekly_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    holdout: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Return seasonal naive and last-value baseline forecasts for the holdout period."""
    last_train_value = f"IF(rows_from_end = {holdout + 1}, demand_cartons, NULL)"
    return (
        holdout_split(weekly_df, keys, holdout)
        .selectExpr(
            "*",
            f"lag(demand_cartons, {SEASON_LENGTH}) {_series_window_sql(keys)} AS seasonal_naive",
            f"max({last_train_value}) {_series_window_sql(keys, _UNBOUNDED_FRAME)} AS last_value",
        )
        .filter(f"split = 'test' AND series_rows >= {SEASON_LENGTH + holdout}")
        .selectExpr(
            *keys, "week_no", "demand_cartons AS actual", "seasonal_naive", "last_value"
        )
    )


def get_latest_weeks(
    weekly_df: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest ``n`` rows of each series."""
    return top_n(weekly_df, [desc("week_no")], n, keys).drop("rank")


def collect_series_arrays(
    weekly_df: DataFrame, *columns: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Collect ``week_no`` and ``columns`` into arrays sorted by week, one row per series."""
    fields = ["week_no", *columns]
    return (
        weekly_df.groupBy(*keys)
        .agg(expr(f"sort_array(collect_list(struct({', '.join(fields)}))) AS history"))
        .selectExpr(*keys, *(f"history.{field} AS {field}" for field in fields))
    )


def next_step_feature_exprs(demand_array: str) -> list[str]:
    """Build next-step lag and rolling mean expressions from a demand array sorted by week."""
    lag_exprs = [f"try_element_at({demand_array}, -{lag}) AS lag_{lag}" for lag in LAGS]
    mean_exprs = [
        f"({' + '.join(f'try_element_at({demand_array}, -{offset + 1})' for offset in range(size))})"
        f" / {size} AS roll_mean_{size}"
        for size in ROLLING_WINDOW_SIZES
    ]
    return lag_exprs + mean_exprs


def build_next_week_features(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build the lag and rolling mean features used to forecast the next week of each series."""
    recent_df = get_latest_weeks(weekly_df, max(LAGS + ROLLING_WINDOW_SIZES), keys)
    return collect_series_arrays(recent_df, "demand_cartons", keys=keys).selectExpr(
        *keys,
        "element_at(week_no, -1) + 1 AS week_no",
        *next_step_feature_exprs("demand_cartons"),
    )


def summarize_latest_year(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute ``total`` and ``weekly_std`` over the latest season, excluding shorter series."""
    return (
        get_latest_weeks(weekly_df, SEASON_LENGTH, keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS weeks"),
            expr("sum(demand_cartons) AS total"),
            expr("stddev_samp(demand_cartons) AS weekly_std"),
        )
        .filter(f"weeks = {SEASON_LENGTH}")
    )
