"""Supplier assessment job and reports on vendor quality and delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stockwright.operators import quality
from stockwright.operators.skew import add_global_aggregates
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Results, publish_results, read_input


def _get_worst_vendor_chart(points: DataFrame, defect_rates: DataFrame) -> DataFrame:
    best_and_worst = quality.find_best_and_worst_vendors(defect_rates)
    with_worst_vendor = add_global_aggregates(
        points, best_and_worst, worst="max(IF(role = 'worst', vendor, NULL))"
    )
    return with_worst_vendor.filter("vendor = worst").drop("worst")


def build_supplier_results(inspections: DataFrame, lead_times: DataFrame) -> Results:
    """Build the vendor scorecard and its supporting control charts and hypothesis tests."""
    lots = materialize(quality.clean_inspections(inspections))
    defect_rates = materialize(quality.compute_vendor_defect_rates(lots))
    lead_time_tests = materialize(
        quality.lead_time_t_test(quality.clean_deliveries(lead_times))
    )
    points = quality.compute_p_chart_points(lots)
    scorecard = quality.build_vendor_scorecard(defect_rates, lead_time_tests)
    return {
        "Scorecard": scorecard.orderBy(desc("composite"), "vendor"),
        "SPC_pcharts": quality.build_spc_summary(points),
        "Proportion_Tests": quality.proportion_test_vs_best(defect_rates),
        "LeadTime_Tests": lead_time_tests,
        "details/Worst_Vendor_Chart": _get_worst_vendor_chart(points, defect_rates),
    }


def assess_suppliers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish control charts, hypothesis tests and the tiered scorecard; return the scorecard."""
    results = build_supplier_results(
        read_input(spark, input_dir, "inspections"),
        read_input(spark, input_dir, "lead_times"),
    )
    return publish_results(results, output_dir)["Scorecard"]


def _load_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.clean_inspections(read_input(spark, input_dir, "inspections"))


def _load_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.clean_deliveries(read_input(spark, input_dir, "lead_times"))


def vendor_defect_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pooled defect rate for each vendor."""
    return quality.compute_vendor_defect_rates(_load_inspections(spark, input_dir))


def p_chart_limits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's unrounded centre line and control limits, for use at goods receipt."""
    return quality.compute_p_chart_limits(_load_inspections(spark, input_dir))


def p_chart_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one p-chart point per lot, flagged if outside its vendor's control limits."""
    return quality.compute_p_chart_points(_load_inspections(spark, input_dir))


def worst_vendor_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the control chart for the vendor with the highest defect rate."""
    lots = materialize(_load_inspections(spark, input_dir))
    return _get_worst_vendor_chart(
        quality.compute_p_chart_points(lots), quality.compute_vendor_defect_rates(lots)
    )


def spc_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's control limits, violation count and upward run flag."""
    return quality.build_spc_summary(p_chart_points(spark, input_dir))


def run_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's run rule violations with their start, end and length."""
    return quality.find_run_rule_violations(p_chart_points(spark, input_dir))


def extreme_vendors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the best (benchmark) and worst vendors by defect rate."""
    return quality.find_best_and_worst_vendors(vendor_defect_rates(spark, input_dir))


def proportion_test_vs_best(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether each vendor's defect rate is significantly worse than the best vendor's."""
    return quality.proportion_test_vs_best(vendor_defect_rates(spark, input_dir))


def quarterly_quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return vendor quality scores relative to peers, with quarter-over-quarter changes."""
    return quality.compute_quarterly_quality_scores(_load_inspections(spark, input_dir))


def lead_time_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether each vendor's mean lead time is significantly longer than promised."""
    return quality.lead_time_t_test(_load_deliveries(spark, input_dir))


def lead_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vendor's lead time percentiles and late delivery rate."""
    return quality.compute_lead_time_percentiles(_load_deliveries(spark, input_dir))
