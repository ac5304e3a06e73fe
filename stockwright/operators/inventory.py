"""Inventory policy: order quantities, safety stock, reorder points, ABC classes and service levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, struct, when

from stockwright.functions.distributions import with_normal_cdf, with_normal_quantile
from stockwright.functions.numbers import (
    double,
    widen_integer,
    finite,
    round_half_even,
    whole,
)
from stockwright.operators.copies import deduplicate_by_id
from stockwright.operators.ordering import add_running_totals, top_n
from stockwright.operators.skew import Lookup, join_lookup, add_global_aggregates
from stockwright.sources.storage import materialize

DAYS_PER_YEAR = 360
# Upper bounds on the cumulative share of annual value for classes A and B.
ABC_THRESHOLDS = (0.70, 0.90)

PLAN_COLUMNS = (
    "sku_id",
    "category",
    "abc_class",
    "annual_demand_units",
    "unit_cost_inr",
    "annual_value_inr",
    "EOQ",
    "orders_per_year",
    "safety_stock",
    "reorder_point",
    "annual_ordering_cost",
    "annual_holding_cost",
    "service_level_target",
)

ANNUAL_VALUE_EXPR = "annual_demand_units * unit_cost_inr"
ACHIEVED_SERVICE_LEVEL_EXPR = "try_divide(cycles - stockouts, cycles)"

# Constraints that the numeric SKU master columns must satisfy before a SKU can be planned.
_VALIDATION_RULES = {
    "annual_demand_units": "annual_demand_units >= 0",
    "unit_cost_inr": "unit_cost_inr > 0",
    "ordering_cost_inr": "ordering_cost_inr >= 0",
    "holding_rate_pct": "holding_rate_pct > 0",
    "lead_time_days": "lead_time_days >= 0",
    "daily_demand_std": f"daily_demand_std >= 0 AND {finite('daily_demand_std')}",
    "service_level_target": "service_level_target > 0 AND service_level_target < 1",
}
_HOLDING_COST_PER_UNIT = "(double(unit_cost_inr) * holding_rate_pct / 100)"


def _mean_lead_time_demand_sql(days_per_year: int) -> str:
    return f"annual_demand_units / {days_per_year} * lead_time_days"


def filter_valid_skus(skus_df: DataFrame) -> DataFrame:
    """Return the SKUs whose numeric columns are all non-null and within range."""
    return skus_df.filter(" AND ".join(_VALIDATION_RULES.values()))


def find_invalid_skus(skus_df: DataFrame) -> DataFrame:
    """Return the SKUs that fail validation, listing the failing columns in ``faulty_columns``."""
    violations = ", ".join(
        f"IF({rule}, NULL, '{column}')" for column, rule in _VALIDATION_RULES.items()
    )
    return skus_df.selectExpr(
        "*", f"concat_ws(',', {violations}) AS faulty_columns"
    ).filter("faulty_columns != ''")


def add_eoq(skus_df: DataFrame) -> DataFrame:
    """Add the economic order quantity ``EOQ`` and ``orders_per_year`` (null when EOQ is 0)."""
    eoq_squared = f"try_divide(2D * annual_demand_units * ordering_cost_inr, {_HOLDING_COST_PER_UNIT})"
    return skus_df.selectExpr(
        "*", f"{whole(f'sqrt({eoq_squared})')} AS EOQ"
    ).selectExpr(
        "*",
        f"{round_half_even('try_divide(annual_demand_units, EOQ)', 1)} AS orders_per_year",
    )


def add_service_factor(
    skus_df: DataFrame, target_col: str = "service_level_target"
) -> DataFrame:
    """Add ``z``, the z-score for each SKU's target service level."""
    return with_normal_quantile(skus_df, target_col, "z")


def add_safety_stock(skus_df: DataFrame) -> DataFrame:
    """Add ``z``, ``sigma`` (the standard deviation of lead-time demand) and ``safety_stock``.

    Each column is null if its inputs are missing or out of range.
    """
    has_valid_inputs = f"{_VALIDATION_RULES['daily_demand_std']} AND {_VALIDATION_RULES['lead_time_days']}"
    return (
        add_service_factor(skus_df)
        .selectExpr(
            "*",
            f"IF({has_valid_inputs}, daily_demand_std * sqrt(lead_time_days), NULL) AS sigma",
        )
        .selectExpr("*", "ceil(z * sigma) AS safety_stock")
    )


def add_reorder_point(
    skus_df: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Add ``reorder_point`` along with the columns from ``add_safety_stock``."""
    reorder_point_expr = (
        f"ceil({_mean_lead_time_demand_sql(days_per_year)} + safety_stock)"
    )
    return add_safety_stock(skus_df).selectExpr(
        "*", f"{reorder_point_expr} AS reorder_point"
    )


def build_stock_policy(skus_df: DataFrame) -> DataFrame:
    """Return the valid SKUs with their safety stock and reorder points."""
    return add_reorder_point(filter_valid_skus(skus_df))


def build_partial_stock_policy(skus_df: DataFrame) -> DataFrame:
    """Compute safety stock and reorder points for unvalidated SKUs, null where inputs are invalid."""
    reorder_point_expr = f"IF({_VALIDATION_RULES['annual_demand_units']}, reorder_point, NULL) AS reorder_point"
    return add_reorder_point(skus_df).selectExpr(
        "sku_id", "z", "sigma", "safety_stock", reorder_point_expr
    )


def add_inventory_costs(policy_df: DataFrame) -> DataFrame:
    """Add annual ordering and holding costs, based on the rounded EOQ and safety stock."""
    ordering_cost = whole("try_divide(annual_demand_units, EOQ) * ordering_cost_inr")
    holding_cost = whole(f"(EOQ / 2 + safety_stock) * {_HOLDING_COST_PER_UNIT}")
    return policy_df.selectExpr(
        "*",
        f"{ordering_cost} AS annual_ordering_cost",
        f"{holding_cost} AS annual_holding_cost",
    )


def add_annual_value(skus_df: DataFrame) -> DataFrame:
    """Add ``annual_value_inr``, annual demand multiplied by unit cost."""
    return skus_df.selectExpr("*", f"{ANNUAL_VALUE_EXPR} AS annual_value_inr")


def abc_classify(
    values_df: DataFrame, thresholds: tuple[float, float] = ABC_THRESHOLDS
) -> DataFrame:
    """Add ``value_rank``, ``cum_value_share`` and ``abc_class`` from ``annual_value_inr``.

    The cumulative share is inclusive, so a SKU that alone exceeds the first threshold is not class A.
    """
    ranked_df = add_running_totals(
        values_df,
        [desc("annual_value_inr"), "sku_id"],
        {"value_rank": "1", "cum_value": widen_integer("annual_value_inr")},
    )
    shares_df = ranked_df.selectExpr(
        "* EXCEPT (all_value_rank, cum_value, all_cum_value)",
        "try_divide(double(cum_value), double(all_cum_value)) AS cum_value_share",
    )
    return shares_df.selectExpr(
        "*",
        f"""CASE WHEN cum_value_share <= {double(thresholds[0])} THEN 'A'
                 WHEN cum_value_share <= {double(thresholds[1])} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def build_pareto_curve(
    skus_df: DataFrame, thresholds: tuple[float, float] = ABC_THRESHOLDS
) -> DataFrame:
    """Build the Pareto curve of the valid SKUs, sorting only their IDs and annual values."""
    values_df = add_annual_value(filter_valid_skus(skus_df)).select(
        "sku_id", "annual_value_inr"
    )
    return abc_classify(values_df, thresholds)


def _class_by_cutoffs(pareto_df: DataFrame) -> Column:
    """Build an ABC class expression, using the last class A and class B SKUs as cutoffs."""
    sort_key = "struct(-annual_value_inr AS value, sku_id)"
    boundaries_df = pareto_df.selectExpr(
        *(f"max({sort_key}) FILTER (WHERE abc_class = '{c}')" for c in "AB")
    )
    abc_class = lit("C")
    for label, boundary in zip("BA", reversed(boundaries_df.first()), strict=True):
        if boundary:
            cutoff = struct(
                lit(boundary.value).alias("value"), lit(boundary.sku_id).alias("sku_id")
            )
            abc_class = when(expr(sort_key) <= cutoff, label).otherwise(abc_class)
    return abc_class


def build_ranked_plan(
    skus_df: DataFrame, pareto_df: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Build the replenishment plan from ``build_pareto_curve`` output; only the sort shuffles full rows."""
    classified_df = add_annual_value(filter_valid_skus(skus_df)).withColumn(
        "abc_class", _class_by_cutoffs(pareto_df)
    )
    plan_df = add_inventory_costs(
        add_reorder_point(add_eoq(classified_df), days_per_year)
    ).selectExpr(*PLAN_COLUMNS)
    return plan_df.orderBy(desc("annual_value_inr"), "sku_id")


def build_replenishment_plan(
    skus_df: DataFrame,
    days_per_year: int = DAYS_PER_YEAR,
    thresholds: tuple[float, float] = ABC_THRESHOLDS,
) -> DataFrame:
    """Compute order quantities, reorder points and costs for valid SKUs, by descending annual value."""
    return build_ranked_plan(
        skus_df, build_pareto_curve(skus_df, thresholds), days_per_year
    )


def summarize_abc_classes(plan_df: DataFrame) -> DataFrame:
    """Return the SKU count, percentage of annual value and total holding cost per ABC class."""
    class_totals_df = plan_df.groupBy("abc_class").agg(
        expr("count(*) AS skus"),
        expr(f"sum({widen_integer('annual_value_inr')}) AS value"),
        expr("sum(annual_holding_cost) AS total_holding_inr"),
    )
    share = round_half_even("try_divide(100 * double(value), double(all_value))", 1)
    return add_global_aggregates(
        materialize(class_totals_df), all_value="sum(value)"
    ).selectExpr(
        "abc_class", "skus", f"{share} AS value_share_pct", "total_holding_inr"
    )


def get_top_value_skus(
    skus_df: DataFrame, n: int = 15, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top ``n`` valid SKUs by annual value, overall or per ``keys``."""
    order_by = [desc("annual_value_inr"), "sku_id"]
    return top_n(add_annual_value(filter_valid_skus(skus_df)), order_by, n, keys)


def compute_abc_migration(
    old_master_df: DataFrame, new_master_df: DataFrame
) -> DataFrame:
    """Return SKUs whose ABC class differs between two masters; null means missing or invalid."""
    old_df = build_pareto_curve(old_master_df).selectExpr(
        "sku_id", "abc_class AS old_class"
    )
    new_df = build_pareto_curve(new_master_df).selectExpr(
        "sku_id", "abc_class AS new_class"
    )
    return old_df.join(new_df, "sku_id", "full").filter(
        "old_class IS DISTINCT FROM new_class"
    )


def compute_expected_service_level(
    policy_df: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Compute P(lead-time demand <= rounded reorder point) per SKU, assuming a normal distribution."""
    z_score_expr = f"try_divide(reorder_point - {_mean_lead_time_demand_sql(days_per_year)}, sigma) AS cover"
    return with_normal_cdf(
        policy_df.selectExpr("*", z_score_expr), "cover", "covered"
    ).selectExpr(
        "sku_id",
        "service_level_target AS target",
        "safety_stock",
        "reorder_point",
        "IF(sigma = 0, 1D, covered) AS expected_service",
    )


def clean_cycles(cycles_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop cycles with a null SKU or demand and deduplicate by ID, retaining ``extra_cols``."""
    valid_df = cycles_df.filter("sku_id IS NOT NULL AND lead_time_demand IS NOT NULL")
    return deduplicate_by_id(
        valid_df.select("cycle_id", "sku_id", "lead_time_demand", *extra_cols),
        "cycle_id",
    )


def count_stockouts(cycles_df: DataFrame, *keys: str) -> DataFrame:
    """Count cycles and stockouts (demand strictly above the reorder point) per ``keys``."""
    return cycles_df.groupBy(*keys).agg(
        expr("count(*) AS cycles"),
        expr("count_if(lead_time_demand > reorder_point) AS stockouts"),
    )


def audit_service_levels(
    policy_df: DataFrame, cycles_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute each SKU's achieved service level, retaining ``extra_cols`` from the policy.

    Cycles far outnumber SKUs, so a shuffle hash join is used to avoid sorting them.
    """
    reorder_point_lookup = Lookup(
        policy_df.select("sku_id", "reorder_point"), "sku_id", "shuffle_hash"
    )
    matched_df = reorder_point_lookup.join(cycles_df, "cycle_id")
    return policy_df.join(
        count_stockouts(matched_df, "sku_id"), "sku_id", "left"
    ).selectExpr(
        "sku_id",
        "service_level_target AS target",
        "safety_stock",
        "reorder_point",
        "coalesce(cycles, 0) AS cycles",
        "coalesce(stockouts, 0) AS stockouts",
        f"{ACHIEVED_SERVICE_LEVEL_EXPR} AS achieved",
        *extra_cols,
    )


def compute_abc_service_gaps(plan_df: DataFrame, cycles_df: DataFrame) -> DataFrame:
    """Compute the achieved service level and the number of SKUs below target per ABC class."""
    return (
        audit_service_levels(plan_df, cycles_df, "abc_class")
        .groupBy("abc_class")
        .agg(
            expr("count(*) AS skus"),
            expr("sum(cycles) AS cycles"),
            expr("sum(stockouts) AS stockouts"),
            expr("count_if(achieved < target) AS skus_below_target"),
        )
        .selectExpr(
            "* EXCEPT (skus_below_target)",
            f"{ACHIEVED_SERVICE_LEVEL_EXPR} AS achieved",
            "skus_below_target",
        )
    )


def build_demand_histogram(cycles_df: DataFrame, bins: int = 40) -> DataFrame:
    """Build an equal-width histogram of lead-time demand per SKU, omitting empty bins.

    The last bin includes its upper edge. Constant demand gets a one-unit range centred on its value.
    """
    cycles_df = materialize(cycles_df)
    ranges_df = cycles_df.groupBy("sku_id").agg(
        expr("min(lead_time_demand) AS lo"), expr("max(lead_time_demand) AS hi")
    )
    # Integer division keeps values that lie exactly on an edge in the upper bin.
    bin_index = f"({bins} * ({widen_integer('lead_time_demand')} - lo)) DIV ({widen_integer('hi')} - lo)"
    bin_expr = f"int(IF(lo = hi, {bins // 2}, least({bin_index}, {bins - 1}))) AS bin"
    start = "IF(lo = hi, lo - 0.5D, lo)"
    width = "IF(lo = hi, 1D, double(hi) - lo)"
    return (
        join_lookup(cycles_df, ranges_df, "sku_id", "cycle_id")
        .selectExpr("sku_id", "lo", "hi", bin_expr)
        .groupBy("sku_id", "lo", "hi", "bin")
        .count()
        .selectExpr(
            "sku_id",
            "bin",
            f"{start} + bin * {width} / {bins} AS bin_low",
            f"{start} + (bin + 1) * {width} / {bins} AS bin_high",
            "count AS cycles",
        )
    )


def compute_observed_reorder_point(
    skus_df: DataFrame, cycles_df: DataFrame
) -> DataFrame:
    """Compute the exact quantile of each SKU's lead-time demand at its target service level."""
    targets_df = skus_df.filter(_VALIDATION_RULES["service_level_target"]).selectExpr(
        "sku_id", "service_level_target AS target"
    )
    ranked_df = add_running_totals(
        join_lookup(cycles_df, targets_df, "sku_id", "cycle_id"),
        ["lead_time_demand", "cycle_id"],
        {"cycles": "1"},
        key="sku_id",
    )
    return ranked_df.filter("cycles = ceil(target * all_cycles)").selectExpr(
        "sku_id",
        "target",
        "all_cycles AS cycles",
        "lead_time_demand AS observed_reorder_point",
    )


def compute_demand_driven_reorder_point(
    skus_df: DataFrame, latest_year_df: DataFrame
) -> DataFrame:
    """Compare each SKU's master reorder point with one recomputed from its latest year of demand.

    ``latest_year_df`` has one row per ``series_id`` with that year's ``total`` and ``weekly_std``.
    """
    observed_df = latest_year_df.selectExpr(
        "series_id AS sku_id",
        "total AS annual_demand_units",
        "weekly_std / sqrt(7) AS daily_demand_std",
    )
    master_df = build_stock_policy(skus_df).selectExpr(
        "sku_id",
        "lead_time_days",
        "service_level_target",
        "reorder_point AS master_point",
    )
    return add_reorder_point(master_df.join(observed_df, "sku_id")).selectExpr(
        "sku_id",
        "annual_demand_units AS observed_annual_demand",
        "daily_demand_std AS observed_daily_std",
        "master_point AS reorder_point",
        "reorder_point AS new_reorder_point",
        "reorder_point - master_point AS change_units",
    )


def simulate_policy(skus_df: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Simulate each SKU's orders, shortages and on-hand stock against actual weekly demand.

    Stock starts at the reorder point plus one EOQ. When the inventory position (stock plus open
    orders) is at or below the reorder point, the smallest multiple of EOQ that raises it above that
    point is ordered. Orders arrive after the lead time, rounded up to whole weeks (minimum one).
    Unmet demand is backordered.

    No loop is needed: cumulative orders equal the running maximum of cumulative demand, rounded
    down to a multiple of EOQ. Receipts are stacked as separate rows, so all windows share one shuffle.
    """
    policy_df = (
        add_eoq(build_stock_policy(skus_df))
        .filter("EOQ > 0")
        .selectExpr(
            "sku_id",
            "EOQ",
            "reorder_point",
            "greatest(ceil(lead_time_days / 7), 1) AS lead_weeks",
        )
    )
    demand_df = weekly_df.selectExpr(
        "series_id AS sku_id", "week_no", "demand_cartons AS demand"
    )
    week_window = "OVER (PARTITION BY sku_id ORDER BY week_no)"
    orders_df = (
        demand_df.join(policy_df, "sku_id")
        .selectExpr(
            "*", f"greatest(sum(demand) {week_window}, 0) DIV EOQ * EOQ AS needed"
        )
        .selectExpr("*", f"max(needed) {week_window} AS so_far")
        .selectExpr("*", f"so_far - lag(so_far, 1, 0) {week_window} AS ordered")
    )
    events_df = orders_df.selectExpr(
        "sku_id",
        "EOQ",
        "reorder_point",
        "ordered",
        "stack(2, week_no, true, demand, week_no + lead_weeks, false, -ordered)"
        " AS (week_no, is_demand, outflow)",
    )
    receipts_first_window = "OVER (PARTITION BY sku_id ORDER BY week_no, is_demand)"
    return (
        events_df.selectExpr(
            "*", f"reorder_point + EOQ - sum(outflow) {receipts_first_window} AS stock"
        )
        .filter("is_demand")
        .selectExpr("*", "greatest(least(outflow, -stock), 0) AS shortage")
        .groupBy("sku_id", "EOQ", "reorder_point")
        .agg(
            expr("count(*) AS weeks"),
            expr("count_if(ordered > 0) AS orders"),
            expr("sum(ordered) AS units_ordered"),
            expr("sum(shortage) AS short_units"),
            expr("count_if(shortage > 0) AS stockout_weeks"),
            expr(
                "1 - try_divide(sum(shortage), sum(greatest(outflow, 0))) AS fill_rate"
            ),
            expr("avg(greatest(stock, 0)) AS mean_on_hand"),
        )
    )
