"""Spreadsheet ingestion. Files are parsed in parallel; invalid ones are reported without raising.

``uploads`` is a DataFrame with the columns ``source_file``, ``kind``, ``uploaded_at`` and
``content``, which is null if the file could not be read. File names are unique within a kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    explode,
    expr,
    from_json,
    lit,
    split,
    to_json,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.functions.numbers import finite
from stockwright.session import (
    register_pickle_by_value,
    get_shuffle_partitions,
    create_small_dataframe,
)
from stockwright.sources.folders import (
    MAX_FILE_BYTES,
    to_arrow_uri,
    list_files,
    read_file_contents,
)
from stockwright.sources.schemas import SCHEMAS, get_event_time_column
from stockwright.sources.storage import exists, make_folder
from stockwright.sources.tables import write_results
from stockwright.sources.xlsx import MAX_UNPACKED_BYTES, read_sheets

register_pickle_by_value(__name__)

# Required sheets for each workbook kind, mapped to the input tables they contain.
SHEET_TABLES = {
    "demand": {"Demand": "demand"},
    "inventory": {"SKUs": "skus"},
    "delays": {"Shipments": "shipments"},
    "quality": {"Inspections": "inspections", "LeadTimes": "lead_times"},
    "freight": {"Shipments": "freight"},
    "tender": {"Lanes": "lanes"},
    "segments": {"SKU_Profile": "sku_profile", "Transactions": "basket_lines"},
}

MAX_UNPACKED_BYTES_KEY = "spark.stockwright.maxUnpackedBytes"

_SCAN_SCHEMA = (
    "source_file string, kind string, uploaded_at timestamp_ntz, sheet string, file_ok boolean,"
    " status string, missing_columns string, data_rows bigint, digest binary,"
    " sheet_row int, cells array<struct<kind: string, text: string>>"
)
_ROWS_PER_BATCH = 5_000
_MANIFEST = "stockwright_manifest"
# Excel serial dates count days from this epoch; the bounds correspond to the years 1 and 9999.
_EXCEL_EPOCH_SQL = "DATE '1899-12-30'"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465


def get_sheet_columns(table: str) -> dict[str, str]:
    """Return a table's sheet columns and types, dates first, excluding those generated on load."""
    generated_columns = ("series_id", "inspection_id", get_event_time_column(table))
    dates_first = sorted(SCHEMAS[table].items(), key=lambda column: column[1] != "date")
    return {name: dtype for name, dtype in dates_first if name not in generated_columns}


def _to_uploads(files: DataFrame, kind: Column) -> DataFrame:
    uploads = files.select("name", kind, "modified_at", "content")
    return uploads.toDF("source_file", "kind", "uploaded_at", "content")


def read_folder(
    spark: SparkSession, folder: str, kind: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Recursively read a folder's files as uploads of one kind, named by relative path."""
    return _to_uploads(
        read_file_contents(list_files(spark, folder), folder, max_bytes), lit(kind)
    )


def read_uploads(
    spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read uploads from a folder with a subfolder per kind, or one written by ``archive_uploads``.

    Files are named by their path relative to the subfolder. Top-level files have a null kind.
    """
    if exists(spark, f"{folder}/{_MANIFEST}"):
        return read_file_contents(
            spark.read.parquet(f"{folder}/{_MANIFEST}"), folder, max_bytes
        )
    if not any(exists(spark, f"{folder}/{kind}") for kind in SHEET_TABLES):
        raise FileNotFoundError(
            f"{folder} has none of the subfolders {', '.join(SHEET_TABLES)}"
        )
    files = read_file_contents(list_files(spark, folder), folder, max_bytes)
    parts = split("name", "/", 2)
    path_columns = {
        "name": element_at(parts, -1),
        "subfolder": try_element_at(parts, lit(-2)),
    }
    return _to_uploads(files.withColumns(path_columns), col("subfolder"))


def archive_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each upload to a file in a shared folder, with a manifest listing only these uploads.

    Files are named by a hash of their kind and name to prevent path traversal.
    """
    uri = to_arrow_uri(uploads.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for upload in batch.select(["path", "content"]).to_pylist():
                with filesystem.open_output_stream(f"{root}/{upload['path']}") as file:
                    file.write(upload["content"] or b"")
            yield batch.drop_columns("content")

    files = uploads.selectExpr(
        "*",
        "sha2(to_json(array(kind, source_file)), 256) || '.xlsx' AS path",
        "bigint(length(content)) AS size",
    )
    make_folder(uploads.sparkSession, folder)
    write_results(
        {_MANIFEST: files.mapInArrow(write_files, files.drop("content").schema)}, folder
    )


def scan_workbooks(uploads: DataFrame) -> DataFrame:
    """Return a status row for each required sheet of each file, plus its data rows as raw cells.

    This is the only step that reads file contents. Files of unknown kinds are skipped, and those
    whose uncompressed size exceeds ``spark.stockwright.maxUnpackedBytes`` are marked unreadable.
    """
    max_unpacked = int(
        uploads.sparkSession.conf.get(MAX_UNPACKED_BYTES_KEY, str(MAX_UNPACKED_BYTES))
    )
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    record_type = pa.struct(to_arrow_schema(schema))
    required_columns = {
        kind: {sheet: list(get_sheet_columns(table)) for sheet, table in sheets.items()}
        for kind, sheets in SHEET_TABLES.items()
    }

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for upload in batch.to_pylist():
                content = upload.pop("content") or b""
                sheets = read_sheets(
                    content, required_columns[upload["kind"]], max_unpacked
                )
                file_ok = all(status == "ok" for status, _, _ in sheets.values())
                digest = hashlib.sha256(content).digest()
                for sheet, (status, missing, rows) in sheets.items():
                    metadata = *upload.values(), sheet, file_ok, status
                    row_count = len(rows) if status == "ok" else None
                    yield *metadata, ",".join(
                        missing
                    ) or None, row_count, digest, None, None
                    yield from ((*metadata, None, None, None, *row) for row in rows)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_records(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))

    # Parsing a file costs far more than shuffling it, so repartition first to balance the load.
    return (
        uploads.filter(col("kind").isin(*SHEET_TABLES))
        .select("source_file", "kind", "uploaded_at", "content")
        .repartition(get_shuffle_partitions(uploads.sparkSession), "source_file")
        .mapInArrow(parse_batches, schema)
    )


def mark_duplicate_files(scan: DataFrame) -> DataFrame:
    """Mark valid files with the same kind and content as "duplicate", except the first by name."""
    valid_sheets = scan.filter("file_ok AND sheet_row IS NULL")
    originals = valid_sheets.groupBy("kind", "digest").agg(
        F.min("source_file").alias("source_file")
    )
    file_keys = ["kind", "source_file"]
    duplicates = (
        valid_sheets.join(originals, file_keys, "anti")
        .selectExpr(*file_keys, "true AS is_copy")
        .distinct()
    )
    status_updates = {
        "status": expr("IF(is_copy, 'duplicate', status)"),
        "file_ok": expr("file_ok AND is_copy IS NULL"),
    }
    return (
        scan.join(duplicates, file_keys, "left")
        .withColumns(status_updates)
        .drop("is_copy")
    )


def get_sheet_statuses(scan: DataFrame) -> DataFrame:
    """Return the status of each required sheet in each file.

    The scan assigns "ok", "unreadable", "missing_sheet" or "missing_column".
    """
    return scan.filter("sheet_row IS NULL").selectExpr(
        "source_file", "sheet", "status", "missing_columns", "data_rows"
    )


def find_misclassified_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that are invalid for their ``kind`` but have all sheets and columns of another.

    Returns one row per file and matching kind (``looks_like``), with the number of ``data_rows``
    it would produce. Only files that fail validation are parsed again.
    """
    file_keys = ["source_file", "kind"]
    statuses = scan_workbooks(uploads).filter("sheet_row IS NULL")
    excluded_files = statuses.filter("file_ok OR status = 'unreadable'").select(
        *file_keys
    )
    candidates = uploads.join(excluded_files, file_keys, "anti").select(
        to_json(array(*file_keys)).alias("source_file"),
        explode(lit(list(SHEET_TABLES))).alias("kind"),
        "uploaded_at",
        "content",
    )
    matches = scan_workbooks(candidates).filter("sheet_row IS NULL AND file_ok")
    original_key = from_json("source_file", "array<string>")
    totals = matches.groupBy(original_key[0], original_key[1], "kind").agg(
        F.sum("data_rows")
    )
    return totals.toDF(*file_keys, "looks_like", "data_rows")


def _build_cell_cast_sql(cell: str, dtype: str) -> str:
    """Build SQL that casts a raw cell to ``dtype``, yielding null for blank or invalid values."""
    text = f"{cell}.text"
    if dtype == "string":
        return f"IF({cell}.kind = 'error', NULL, {text})"
    if dtype == "date":
        days = f"try_cast({text} AS DOUBLE)"
        return rf"""CASE WHEN {cell}.kind = 'number' AND {days} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}
                         THEN date_add({_EXCEL_EPOCH_SQL}, int(floor({days})))
                         WHEN {text} RLIKE r'^\d{{4}}-\d\d-\d\d\z'
                         THEN try_cast({text} AS DATE) END"""
    decimal_text = (
        rf"regexp_extract({text}, r'^[\s\h]*([+-]?(?:\d+\.?\d*|\.\d+))[\s\h]*$')"
    )
    numeric_text = f"IF({cell}.kind = 'number', {text}, {decimal_text})"
    as_double = f"try_cast({numeric_text} AS DOUBLE)"
    if dtype == "double":
        return f"IF({finite(as_double)}, {as_double}, NULL)"
    as_decimal = f"try_cast({numeric_text} AS DECIMAL(38, 18))"
    return f"IF({as_double} % 1 = 0 AND {as_decimal} % 1 = 0, try_cast({as_decimal} AS {dtype}), NULL)"


def parse_sheet_rows(
    scan: DataFrame, kind: str, sheet: str, *extra_columns: str
) -> DataFrame:
    """Return a sheet's typed rows from all files of a kind, with source file and row number."""
    columns = enumerate(get_sheet_columns(SHEET_TABLES[kind][sheet]).items())
    rows = scan.filter(
        f"kind = '{kind}' AND sheet = '{sheet}' AND sheet_row IS NOT NULL"
    )
    return rows.selectExpr(
        "source_file",
        "sheet_row",
        *extra_columns,
        *(
            f"{_build_cell_cast_sql(f'cells[{i}]', dtype)} AS {name}"
            for i, (name, dtype) in columns
        ),
    )


def find_invalid_cells(scan: DataFrame) -> DataFrame:
    """Return the non-blank cells of valid files that ``parse_sheet_rows`` would read as null.

    Each row has the cell's location, the ``expected`` type, the text ``found`` and the ``fault``:
    "error_value", "not_a_date", "not_a_number", "fraction" or "out_of_range". Blank cells and
    unused columns are ignored. All sheets are checked in one pass.
    """
    column_specs = [
        (kind, sheet, position, *column)
        for kind, sheets in SHEET_TABLES.items()
        for sheet, table in sheets.items()
        for position, column in enumerate(get_sheet_columns(table).items())
    ]
    schema = "kind string, sheet string, place int, column string, expected string"
    column_lookup = broadcast(
        create_small_dataframe(scan.sparkSession, column_specs, schema)
    )
    dtypes = sorted({dtype for *_, dtype in column_specs})
    null_checks = " ".join(
        f"WHEN '{dtype}' THEN {_build_cell_cast_sql('cell', dtype)} IS NULL"
        for dtype in dtypes
    )
    row_keys = ["source_file", "kind", "sheet", "sheet_row"]
    as_double = _build_cell_cast_sql("cell", "double")
    return (
        scan.filter("file_ok")
        .selectExpr(*row_keys, "posexplode(cells) AS (place, cell)")
        .join(column_lookup, ["kind", "sheet", "place"])
        .filter(f"trim(cell.text) != '' AND CASE expected {null_checks} END")
        .selectExpr(
            *row_keys,
            "column",
            "expected",
            "cell.text AS found",
            f"""CASE WHEN cell.kind = 'error' THEN 'error_value'
                     WHEN expected = 'date' THEN 'not_a_date'
                     WHEN {as_double} IS NULL THEN 'not_a_number'
                     WHEN {as_double} % 1 != 0 THEN 'fraction'
                     ELSE 'out_of_range' END AS fault""",
        )
    )


def read_workbooks(
    spark: SparkSession, folder: str, kind: str, sheet: str
) -> DataFrame:
    """Read the given sheet from every workbook in a folder into one DataFrame."""
    return parse_sheet_rows(
        scan_workbooks(read_folder(spark, folder, kind)), kind, sheet
    )
