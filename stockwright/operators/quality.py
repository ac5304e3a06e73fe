"""Supplier quality: defect rates, control charts, significance tests and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.functions.distributions import with_normal_pvalue, with_t_pvalue
from stockwright.functions.numbers import double, finite, round_half_even
from stockwright.operators.copies import deduplicate_by_id
from stockwright.operators.ordering import add_running_totals
from stockwright.operators.skew import join_lookup, add_global_aggregates
from stockwright.sources.storage import materialize

PROMISED_DAYS = 5.0
SIGNIFICANCE_LEVEL = 0.05
RUN_LENGTH = 8
WEEKS_PER_QUARTER = 13
# The weights of quality and delivery in the composite score.
SCORECARD_WEIGHTS = (0.6, 0.4)
# Tiers from worst to best, and their composite score boundaries.
TIERS = ("Exit/PIP", "Develop", "Preferred")
TIER_EDGES = (-1, 40, 70, 101)

_VALID_LOT = (
    "vendor IS NOT NULL AND sample_size > 0 AND defects >= 0 AND defects <= sample_size"
)
_VALID_DELIVERY = (
    f"vendor IS NOT NULL AND lead_time_days >= 0 AND {finite('lead_time_days')}"
)


def filter_valid_inspections(inspections: DataFrame) -> DataFrame:
    """Keep inspections with a non-null vendor and week, and valid sample and defect counts."""
    return inspections.filter(f"{_VALID_LOT} AND week IS NOT NULL").selectExpr(
        "inspection_id", "vendor", "week", "sample_size", "defects"
    )


def clean_inspections(inspections: DataFrame) -> DataFrame:
    """Drop invalid inspections and deduplicate by ``inspection_id``."""
    return deduplicate_by_id(filter_valid_inspections(inspections), "inspection_id")


def clean_deliveries(lead_times: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop invalid deliveries and deduplicate by ``shipment_ref``, retaining ``extra_cols``."""
    valid_df = lead_times.filter(_VALID_DELIVERY)
    return deduplicate_by_id(
        valid_df.selectExpr("shipment_ref", "vendor", "lead_time_days", *extra_cols),
        "shipment_ref",
    )


def compute_vendor_defect_rates(lots: DataFrame, *period_cols: str) -> DataFrame:
    """Compute the pooled defect rate, grouped by vendor and any ``period_cols``."""
    return lots.groupBy("vendor", *period_cols).agg(
        expr("count(*) AS lots"),
        expr("sum(sample_size) AS sampled"),
        expr("sum(defects) AS defects"),
        expr("sum(defects) / sum(sample_size) AS defect_rate"),
    )


def summarize_vendors(inspections: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Compute the defect rate and mean lead time per vendor.

    The input rows have no IDs, so all valid rows are counted without deduplication.
    """
    rates = compute_vendor_defect_rates(inspections.filter(_VALID_LOT))
    lead_time_stats = (
        lead_times.filter(_VALID_DELIVERY)
        .groupBy("vendor")
        .agg(
            expr("count(*) AS deliveries"),
            expr("avg(lead_time_days) AS mean_lead_time"),
        )
    )
    return rates.join(lead_time_stats, "vendor", "full").selectExpr(
        "vendor",
        "coalesce(lots, 0) AS inspections",
        "coalesce(deliveries, 0) AS deliveries",
        "defect_rate",
        "mean_lead_time",
    )


def compute_p_chart_limits(lots: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each vendor's centre line and control limits, using its mean sample size."""
    margin = (
        f"{double(sigmas)} * sqrt(defect_rate * (1 - defect_rate) / (sampled / lots))"
    )
    return compute_vendor_defect_rates(lots).selectExpr(
        "vendor",
        "defect_rate AS p_bar",
        f"defect_rate + {margin} AS UCL",
        f"greatest(defect_rate - {margin}, 0D) AS LCL",
    )


def compute_p_chart_points(
    lots: DataFrame, limits: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Join each lot to its vendor's control limits and flag points outside them.

    By default, ``limits`` are computed from ``lots``. For streaming input, ``history`` is used to
    detect hot vendor keys (see ``join_lookup``).
    """
    if limits is None:
        lots = materialize(lots)
        limits = compute_p_chart_limits(lots)
    points = lots.selectExpr(
        "inspection_id", "vendor", "week", "defects / sample_size AS p_hat"
    )
    return join_lookup(
        points, limits, "vendor", "inspection_id", history=history
    ).selectExpr(
        *points.columns,
        "p_bar",
        "UCL",
        "LCL",
        "p_hat > UCL OR p_hat < LCL AS beyond_limits",
    )


def _add_run_ids(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Flag points above the centre line as ``high`` and add ``breaks`` as the run ID."""
    flagged = points.selectExpr(
        "vendor", "week", "inspection_id", "p_hat > p_bar AS high", *extra_cols
    )
    order_cols = ["week", "inspection_id"]
    return add_running_totals(
        flagged, order_cols, {"breaks": "int(NOT high)"}, key="vendor"
    )


def find_run_rule_violations(
    points: DataFrame, min_run_length: int = RUN_LENGTH
) -> DataFrame:
    """Find runs of at least ``min_run_length`` consecutive lots above the centre line.

    Missing weeks do not break a run.
    """
    return (
        _add_run_ids(points)
        .filter("high")
        .groupBy("vendor", "breaks")
        .agg(
            expr(
                "min(struct(week, inspection_id)).inspection_id AS first_inspection_id"
            ),
            expr("min(week) AS first_week"),
            expr("max(week) AS last_week"),
            expr("count(*) AS run_length"),
        )
        .filter(f"run_length >= {min_run_length}")
        .drop("breaks")
    )


def summarize_weekly_runs(points: DataFrame) -> DataFrame:
    """Summarize runs above the centre line per vendor and week.

    Returns the number of ``points`` and the ``opening``, ``longest`` and ``closing`` run lengths.
    """
    flagged = points.selectExpr(
        "*", "struct(vendor, week) AS cell", "p_hat > p_bar AS high"
    )
    return (
        add_running_totals(
            flagged, ["inspection_id"], {"breaks": "int(NOT high)"}, key="cell"
        )
        .groupBy("cell", "breaks")
        .agg(expr("count(*) AS points"), expr("count_if(high) AS run"))
        .groupBy("cell")
        .agg(
            expr("sum(points) AS points"),
            expr("max(IF(breaks = 0, run, 0)) AS opening"),
            expr("max(run) AS longest"),
            expr("max_by(run, breaks) AS closing"),
        )
        .selectExpr("cell.*", "* EXCEPT (cell)")
    )


def compute_run_status(
    weekly_runs: DataFrame, min_run_length: int = RUN_LENGTH
) -> DataFrame:
    """Compute each vendor's longest and current run above the centre line.

    ``weekly_runs`` is the output of ``summarize_weekly_runs``.
    """
    vendor_window = "PARTITION BY vendor ORDER BY week"
    preceding_window = (
        f"{vendor_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    last_break_position = (
        f"max(IF(closing < points, through - closing, 0)) OVER ({preceding_window})"
    )
    return (
        weekly_runs.selectExpr("*", f"sum(points) OVER ({vendor_window}) AS through")
        .selectExpr(
            "*", f"through - points - coalesce({last_break_position}, 0) AS carried_in"
        )
        .groupBy("vendor")
        .agg(
            expr("sum(points) AS points"),
            expr("max(greatest(longest, carried_in + opening)) AS longest_run"),
            expr(
                "max_by(closing + IF(closing = points, carried_in, 0), week) AS current_run"
            ),
        )
        .selectExpr("*", f"current_run >= {min_run_length} AS alarm")
    )


def build_spc_summary(points: DataFrame, min_run_length: int = RUN_LENGTH) -> DataFrame:
    """Summarize each vendor's control limits, out-of-limit points and upward run rule status."""
    limit_cols = ("p_bar", "UCL", "LCL")
    return (
        _add_run_ids(points, *limit_cols, "beyond_limits")
        .groupBy("vendor", *limit_cols, "breaks")
        .agg(expr("count_if(beyond_limits) AS beyond"), expr("count_if(high) AS run"))
        .groupBy("vendor", *limit_cols)
        .agg(
            expr("sum(beyond) AS points_beyond_limits"), expr("max(run) AS longest_run")
        )
        .selectExpr(
            "vendor",
            *(f"{round_half_even(column, 4)} AS {column}" for column in limit_cols),
            "points_beyond_limits",
            f"IF(longest_run >= {min_run_length}, 'Yes', 'No') AS upward_run_{min_run_length}",
        )
    )


def _min_vendor_by_sql(order_expr: str) -> str:
    return (
        f"min(struct({order_expr} AS position, vendor, sampled, defects, defect_rate))"
    )


def find_best_and_worst_vendors(rates: DataFrame) -> DataFrame:
    """Find the vendors with the lowest and highest defect rates; break ties by ascending name."""
    return (
        rates.selectExpr(
            f"{_min_vendor_by_sql('defect_rate')} AS best",
            f"{_min_vendor_by_sql('-defect_rate')} AS worst",
        )
        .selectExpr("stack(2, 'best', best, 'worst', worst) AS (role, holder)")
        .filter("holder IS NOT NULL")
        .select("role", "holder.vendor", "holder.sampled", "holder.defect_rate")
    )


def proportion_test_vs_best(
    rates: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a pooled two-sided z-test of each vendor's defect rate against the best vendor's.

    The p-values are uncorrected.
    """
    pooled_rate = "((defects + best.defects) / (sampled + best.sampled))"
    std_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / sampled + 1 / best.sampled))"
    )
    z_scores = add_global_aggregates(
        materialize(rates), best=_min_vendor_by_sql("defect_rate")
    ).selectExpr(
        "vendor",
        "defect_rate",
        "vendor = best.vendor AS is_best",
        f"IF(vendor = best.vendor, NULL, try_divide(defect_rate - best.defect_rate, {std_error})) AS z",
    )
    return with_normal_pvalue(z_scores, "z", "p").selectExpr(
        "vendor",
        f"{round_half_even('defect_rate', 4)} AS defect_rate",
        f"{round_half_even('z', 2)} AS z_vs_best",
        f"{round_half_even('p', 4)} AS p_value",
        f"""CASE WHEN is_best THEN 'benchmark'
                 WHEN p < {double(alpha)} THEN 'worse than best'
                 ELSE 'not distinguishable' END AS verdict_at_5pct""",
    )


def lead_time_t_test(
    deliveries: DataFrame,
    promised_days: float = PROMISED_DAYS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a one-sided t-test of whether each vendor's mean lead time exceeds ``promised_days``."""
    # Merging partial variances of identical values can give a tiny positive floating-point error.
    stddev_expr = (
        "stddev_samp(lead_time_days) * int(min(lead_time_days) < max(lead_time_days))"
    )
    moments = deliveries.groupBy("vendor").agg(
        expr("count(*) AS n"),
        expr("avg(lead_time_days) AS mean"),
        expr(f"{stddev_expr} AS deviation"),
    )
    t_stats = moments.selectExpr(
        "*", f"try_divide(mean - {double(promised_days)}, deviation / sqrt(n)) AS t"
    )
    return with_t_pvalue(t_stats, "t", "n - 1", "p", two_sided=False).selectExpr(
        "vendor",
        f"{round_half_even('mean', 2)} AS mean_lead_time",
        f"{round_half_even('deviation', 2)} AS std_dev",
        f"{round_half_even('t', 2)} AS t_stat",
        f"{round_half_even('p', 4)} AS one_sided_p",
        f"""CASE WHEN p < {double(alpha)} THEN 'breaches promise'
                 ELSE 'consistent with promise' END AS verdict_at_5pct""",
    )


def compute_lead_time_percentiles(
    deliveries: DataFrame, promised_days: float = PROMISED_DAYS
) -> DataFrame:
    """Compute each vendor's late rate and approximate lead-time percentiles (0.1% rank error)."""
    return (
        deliveries.groupBy("vendor")
        .agg(
            expr("count(*) AS deliveries"),
            expr(
                f"count_if(lead_time_days > {double(promised_days)}) / count(*) AS late_share"
            ),
            expr(
                "percentile_approx(lead_time_days, array(0.5D, 0.9D, 0.99D), 1000) AS q"
            ),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def _minmax_score_sql(column: str) -> str:
    return round_half_even(
        f"100 * (1 - try_divide({column} - _least, _most - _least))", 1
    )


def add_minmax_score(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a score from 100 (lowest value) to 0 (highest); null when all values are equal."""
    with_bounds = add_global_aggregates(
        df, _least=f"min({input_col})", _most=f"max({input_col})"
    )
    return with_bounds.selectExpr(
        "* EXCEPT (_least, _most)", f"{_minmax_score_sql(input_col)} AS {output_col}"
    )


def add_vendor_tier(df: DataFrame, edges: tuple[float, ...] = TIER_EDGES) -> DataFrame:
    """Bin composite scores into a ``tier`` column. Boundary scores fall in the lower tier."""
    when_clauses = " ".join(
        f"WHEN composite > {double(low)} AND composite <= {double(high)} THEN '{tier}'"
        for tier, low, high in zip(TIERS, edges[:-1], edges[1:], strict=True)
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS tier")


def build_vendor_scorecard(
    rates: DataFrame,
    lead_time_stats: DataFrame,
    weights: tuple[float, float] = SCORECARD_WEIGHTS,
) -> DataFrame:
    """Score every inspected vendor on quality and delivery, and assign a tier."""
    vendors = materialize(
        rates.select("vendor", "defect_rate").join(
            lead_time_stats.select("vendor", "mean_lead_time"), "vendor", "left"
        )
    )
    scored = add_minmax_score(vendors, "defect_rate", "quality_score")
    scored = add_minmax_score(scored, "mean_lead_time", "delivery_score")
    composite = (
        f"{double(weights[0])} * quality_score + {double(weights[1])} * delivery_score"
    )
    return add_vendor_tier(
        scored.selectExpr("*", f"{round_half_even(composite, 1)} AS composite")
    )


def compute_quarterly_quality_scores(lots: DataFrame) -> DataFrame:
    """Compute min-max vendor quality scores per quarter and their quarter-over-quarter change."""
    with_quarter = lots.selectExpr(
        "*", f"floor((week - 1) / {WEEKS_PER_QUARTER}) + 1 AS quarter_no"
    )
    rates = materialize(
        compute_vendor_defect_rates(with_quarter, "quarter_no").select(
            "vendor", "quarter_no", "defect_rate"
        )
    )
    bounds = rates.groupBy("quarter_no").agg(
        expr("min(defect_rate) AS _least"), expr("max(defect_rate) AS _most")
    )
    scores = join_lookup(rates, bounds, "quarter_no", "vendor").selectExpr(
        *rates.columns, f"{_minmax_score_sql('defect_rate')} AS quality_score"
    )
    vendor_window = "OVER (PARTITION BY vendor ORDER BY quarter_no)"
    score_change = round_half_even(
        f"quality_score - lag(quality_score) {vendor_window}", 1
    )
    is_consecutive = f"lag(quarter_no) {vendor_window} = quarter_no - 1"
    return scores.selectExpr(
        "*", f"IF({is_consecutive}, {score_change}, NULL) AS score_change"
    )
