"""Jobs that ingest, validate and analyse the workbooks uploaded by depots."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from stockwright.models.trees import BoostingSettings
from stockwright.operators import quality
from stockwright.operators.forecasting import BOOSTING
from stockwright.operators.ordering import add_running_totals
from stockwright.plans import suite
from stockwright.session import map_concurrently, run_concurrently
from stockwright.sources.folders import MAX_FILE_BYTES
from stockwright.sources.schemas import get_event_time_column
from stockwright.sources.storage import materialize, new_work_folder_path
from stockwright.sources.tables import (
    Results,
    conform_to_schema,
    publish_results,
    read_input,
)
from stockwright.sources.workbooks import (
    SHEET_TABLES,
    archive_uploads,
    find_invalid_cells,
    find_misclassified_uploads,
    read_folder,
    read_uploads,
    scan_workbooks,
    parse_sheet_rows,
    get_sheet_statuses,
    mark_duplicate_files,
)

# Workbook kinds accepted by each upload table.
UPLOAD_KINDS = {
    "workbooks": ("inventory", "demand", "quality"),
    "logistics_workbooks": ("delays", "freight", "tender", "segments"),
}
DEPOT_ANALYSES = ("plan_inventory", "forecast_demand", "assess_suppliers")
CUTOVER_DATE = date(2025, 1, 1)

# Deduplication keys for tables where a later sheet row supersedes an earlier one.
_TABLE_KEYS = {
    "skus": ["sku_id"],
    "demand": ["series_id", "week_no"],
    "shipments": ["shipment_id"],
    "freight": ["shipment_id"],
    "lanes": ["lane"],
    "sku_profile": ["sku_id"],
}


def build_workbook_results(
    uploads: DataFrame, kind: str, *extra_columns: str
) -> Results:
    """Parse complete workbooks of ``kind`` into one table per sheet, and report skipped files.

    Each file is read once. Quality files have no row keys, so they are deduplicated by content.
    """
    scan_df = materialize(scan_workbooks(uploads.filter(col("kind") == kind)))
    if kind == "quality":
        scan_df = mark_duplicate_files(scan_df)
    valid_df = scan_df.filter("file_ok")
    sheets = {
        sheet: parse_sheet_rows(valid_df, kind, sheet, *extra_columns)
        for sheet in SHEET_TABLES[kind]
    }
    return {
        **sheets,
        "Skipped_Files": get_sheet_statuses(scan_df).filter("status != 'ok'"),
    }


def _conform_to_table(rows: DataFrame, table: str) -> DataFrame:
    """Conform sheet rows to the table schema, deriving columns and deduplicating keyed tables."""
    if table == "demand":
        rows = rows.selectExpr("*", "source_file AS series_id")
    if table == "inspections":
        rows = add_running_totals(
            rows, ["source_file", "sheet_row"], {"inspection_id": "1"}
        )
    if table == "lead_times":
        unique_ref = concat_ws(":", "source_file", "sheet_row", "shipment_ref")
        rows = rows.withColumn("shipment_ref", unique_ref)
    if table == "basket_lines":
        rows = rows.dropna(subset="txn_id")
    if keys := _TABLE_KEYS.get(table):
        sort_key = struct("uploaded_at", "source_file", "sheet_row")
        latest_row = max_by(struct(*rows.columns), sort_key).alias("row")
        rows = rows.dropna(subset=keys).groupBy(*keys).agg(latest_row).select("row.*")
    return conform_to_schema(
        rows.withColumnRenamed(
            "uploaded_at", get_event_time_column(table) or "uploaded_at"
        ),
        table,
    )


def import_uploads(
    uploads: DataFrame, kind: str, input_dir: str, replace: bool = False
) -> DataFrame:
    """Import uploads of one kind into the input tables and return the skipped files.

    The upload time is used as each row's event time. Each demand file is one series. Keyed tables
    (e.g. by SKU, or by series and week) drop rows with a null key and keep the latest row per key,
    even if incomplete, ordered by upload time, file and sheet row. A transaction's basket lines
    may span several files. Inspections and deliveries are not deduplicated by row, but quality
    files are deduplicated by content. The import fails if a table already exists, unless
    ``replace`` is set.
    """
    results = build_workbook_results(uploads, kind, "uploaded_at")
    for sheet, table in SHEET_TABLES[kind].items():
        rows = _conform_to_table(results[sheet], table)
        rows.write.parquet(
            f"{input_dir}/{table}.parquet", "overwrite" if replace else "error"
        )
    return results["Skipped_Files"]


def import_workbooks(
    spark: SparkSession, folder: str, kind: str, input_dir: str, replace: bool = False
) -> DataFrame:
    """Run ``import_uploads`` on a directory, using modification times (UTC) as upload times."""
    return import_uploads(read_folder(spark, folder, kind), kind, input_dir, replace)


def _union_with_label(
    tables: Mapping[object, DataFrame], label_column: str
) -> DataFrame:
    """Union tables by name, with each table's key in ``label_column`` and missing columns null."""
    labelled_dfs = (
        df.select(lit(label).alias(label_column), "*") for label, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def analyse_workbooks(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    only: Iterable[str] | None = None,
    settings: Mapping[str, object] | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Import a workbook directory (see ``read_uploads``), then retrain and publish all analyses.

    Writes ``inputs``, one directory per analysis and ``Skipped_Files`` to ``output_dir``. These
    overwrite any previous output, so an analysis with no valid rows has empty results. Skipped
    files are reported as "other_kind" if no selected analysis reads their kind, and as
    "unreadable" if they exceed ``max_file_bytes``. See ``run_all_analyses`` for ``only``,
    ``settings`` and the returned list of tables.
    """
    analysis_names = suite.chosen_analyses(only)
    required_tables = {
        table for name in analysis_names for table in suite.ANALYSES[name].inputs
    }
    kinds = [
        kind
        for kind, sheets in SHEET_TABLES.items()
        if required_tables.intersection(sheets.values())
    ]
    uploads = read_uploads(spark, folder, max_file_bytes)
    input_dir = f"{output_dir}/inputs"

    import_kind = partial(import_uploads, uploads, input_dir=input_dir, replace=True)
    skipped_df = _union_with_label(
        dict(zip(kinds, map_concurrently(spark, import_kind, kinds))), "kind"
    )
    other_kind_df = uploads.filter(isnull("kind") | ~col("kind").isin(kinds))
    other_kind_df = other_kind_df.selectExpr(
        "kind", "source_file", "'other_kind' AS status"
    )
    publish_results(
        {
            "Skipped_Files": skipped_df.unionByName(
                other_kind_df, allowMissingColumns=True
            )
        },
        output_dir,
    )
    return suite.run_all_analyses(
        spark, input_dir, output_dir, analysis_names, settings
    )


def _load_uploads(
    spark: SparkSession, input_dir: str, table: str = "workbooks"
) -> DataFrame:
    """Load an upload table, prefixing kinds it does not accept so that imports skip them."""
    kind = col("kind")
    accepted_kind = when(kind.isin(*UPLOAD_KINDS[table]), kind)
    resolved_kind = accepted_kind.otherwise(concat(lit(f"{table}: "), kind))
    return read_input(spark, input_dir, table).withColumn("kind", resolved_kind)


def _load_all_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_load_uploads(spark, input_dir, table) for table in UPLOAD_KINDS),
    )


def _load_depot_uploads(spark: SparkSession, input_dir: str, *kinds: str) -> DataFrame:
    return read_input(spark, input_dir, "workbooks").filter(col("kind").isin(*kinds))


def read_sku_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the inventory uploads to a directory, then ingest it into one typed table."""
    job_dir = output_dir or new_work_folder_path(spark, "workbooks")
    archive_uploads(
        _load_depot_uploads(spark, input_dir, "inventory"), f"{job_dir}/uploads"
    )
    uploads = read_uploads(spark, f"{job_dir}/uploads")
    return publish_results(build_workbook_results(uploads, "inventory"), job_dir)[
        "SKUs"
    ]


def read_demand_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the demand uploads, one series per file, into a long-format table."""
    results = build_workbook_results(
        _load_depot_uploads(spark, input_dir, "demand"), "demand"
    )
    return publish_results(results, output_dir)["Demand"]


def audit_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each upload for the required sheets and columns, and quarantine invalid files."""
    uploads = _load_depot_uploads(spark, input_dir, *UPLOAD_KINDS["workbooks"])
    audit_df = materialize(get_sheet_statuses(scan_workbooks(uploads)))
    invalid_df = audit_df.filter("status != 'ok'").drop("data_rows")
    results = {
        "Workbook_Audit": audit_df,
        "Quarantine": invalid_df.join(uploads, "source_file"),
    }
    return publish_results(results, output_dir)["Workbook_Audit"]


def summarize_workbook_vendors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each vendor's defect rate and mean lead time from deduplicated quality uploads."""
    results = build_workbook_results(
        _load_depot_uploads(spark, input_dir, "quality"), "quality"
    )
    publish_results({"Skipped_Files": results["Skipped_Files"]}, output_dir)
    return quality.summarize_vendors(results["Inspections"], results["LeadTimes"])


def find_misclassified_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find uploads that are skipped only because they were submitted as the wrong kind."""
    return find_misclassified_uploads(_load_all_uploads(spark, input_dir))


def find_invalid_workbook_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find non-empty cells in the uploads that would be imported as null."""
    return find_invalid_cells(scan_workbooks(_load_all_uploads(spark, input_dir)))


def report_invalid_cells_in_folder(
    spark: SparkSession, folder: str, output_dir: str
) -> DataFrame:
    """Write ``Cell_Faults`` for a directory with one subdirectory per kind, without importing it.

    Fails rather than overwriting an existing report in ``output_dir``.
    """
    report_path = f"{output_dir}/Cell_Faults"
    find_invalid_cells(scan_workbooks(read_uploads(spark, folder))).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)


def _build_depot_findings(published: Callable[[str], DataFrame]) -> DataFrame:
    """Combine the depot results into one row per analysis and SKU, vendor or series."""
    by_series = published("forecast_demand/Forecast_12wk").groupBy(
        col("series_id").alias("subject")
    )
    findings = {
        "plan_inventory": published("plan_inventory/Replenishment_Plan").selectExpr(
            "sku_id AS subject", "abc_class", "EOQ", "reorder_point"
        ),
        "assess_suppliers": published("assess_suppliers/Scorecard").selectExpr(
            "vendor AS subject", "defect_rate", "tier"
        ),
        "forecast_demand": by_series.agg(
            F.sum("forecast_cartons").alias("forecast_cartons")
        ),
    }
    return _union_with_label(findings, "analysis")


def _build_logistics_findings(published: Callable[[str], DataFrame]) -> DataFrame:
    """Combine model outputs into one row per shipment, lane, segmented SKU and association rule."""
    findings = {
        "shipment": published("predict_delays/details/Scored_Shipments").selectExpr(
            "shipment_id AS subject", "delay_risk"
        ),
        "lane": published("model_freight/Lane_Quotes").selectExpr(
            "lane AS subject", "OLS_quote_inr", "RF_quote_inr"
        ),
        "sku": published("segment_and_mine/SKU_Segments").selectExpr(
            "sku_id AS subject", "segment"
        ),
        "rule": published("segment_and_mine/Association_Rules").selectExpr(
            "rule AS subject", "lift"
        ),
    }
    return _union_with_label(findings, "result")


def _swap_and_rerun(
    uploads: DataFrame,
    output_dir: str | None,
    swap_on: date,
    build_findings: Callable[[Callable[[str], DataFrame]], DataFrame],
    **options,
) -> DataFrame:
    """Analyse pre- then post-cutover uploads in one directory, reading back each run's results."""
    spark = uploads.sparkSession
    job_dir = output_dir or new_work_folder_path(spark, "workbooks")
    is_before_cutover = coalesce(col("uploaded_at").cast("date") < swap_on, lit(False))

    def archive_edition(edition: int) -> None:
        edition_uploads = uploads.filter(
            is_before_cutover if edition == 1 else ~is_before_cutover
        )
        archive_uploads(edition_uploads, f"{job_dir}/uploads/edition_{edition}")

    def analyse_edition(edition: int) -> DataFrame:
        analyse_workbooks(
            spark, f"{job_dir}/uploads/edition_{edition}", job_dir, **options
        )
        return materialize(
            build_findings(lambda table: spark.read.parquet(f"{job_dir}/{table}"))
        )

    archive_edition(1)
    # Editions have separate archives, so the second can be written while the first is analysed.
    first_findings, _ = run_concurrently(
        spark, partial(analyse_edition, 1), partial(archive_edition, 2)
    )
    return _union_with_label({1: first_findings, 2: analyse_edition(2)}, "edition")


def rerun_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    swap_on: date = CUTOVER_DATE,
    settings: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Run the depot analyses on pre- then post-cutover uploads and return both editions."""
    options = {"only": DEPOT_ANALYSES, "settings": {"forecast_demand": settings}}
    uploads = _load_uploads(spark, input_dir)
    return _swap_and_rerun(
        uploads, output_dir, swap_on, _build_depot_findings, **options
    )


def rerun_all_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    swap_on: date = CUTOVER_DATE,
    settings: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run all six analyses on the pre-cutover uploads, then on the post-cutover uploads.

    Returns each edition's delay risks, lane quotes, SKU segments and association rules.
    """
    uploads = _load_all_uploads(spark, input_dir)
    return _swap_and_rerun(
        uploads, output_dir, swap_on, _build_logistics_findings, settings=settings
    )
