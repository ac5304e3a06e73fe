"""Load input tables using their declared schemas, and write result tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.session import map_concurrently
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.storage import exists, new_work_folder_path

Results = dict[str, DataFrame]

FORMATS = ("parquet", "csv")
# Set this to true if no CSV input field contains a line break. Spark can then split each file
# across tasks, whereas a multiline file must be read by one task to find the record boundaries.
SINGLE_LINE_CSV_KEY = "spark.stockwright.singleLineCsv"

# RFC 4180 quoting without whitespace trimming. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_RESULT_NAME_PATTERN = re.compile(r"[A-Za-z0-9]\w*(/[A-Za-z0-9]\w*)*")


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"Input '{table}' lacks the columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


def _read_options(fmt: str, single_line: bool = False) -> dict[str, str]:
    if fmt != "csv":
        return {}
    # Spark parses unquoted empty fields as nullValue. With a sentinel that appears in no file,
    # they become null while a quoted "" stays an empty string.
    return {
        **_CSV_OPTIONS,
        "multiLine": str(not single_line).lower(),
        "nullValue": uuid.uuid4().hex,
    }


def _build_cast_sql(name: str, source_type: str, target_type: str) -> str:
    # Many tools write integer columns that contain nulls as floats, such as 12.0.
    is_string_to_int = source_type == "string" and target_type in ("int", "bigint")
    value_sql = (
        rf"regexp_replace({name}, r'(?<=\d)\.0*\s*$', '')" if is_string_to_int else name
    )
    return f"CAST({value_sql} AS {target_type}) AS {name}"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to the schema of ``table``, dropping extra columns and raising on missing ones."""
    source_types = dict(df.dtypes)
    missing = [name for name in SCHEMAS[table] if name not in source_types]
    if missing:
        raise MissingColumnsError(table, missing)
    fields = SCHEMAS[table].items()
    return df.selectExpr(
        *(_build_cast_sql(name, source_types[name], dtype) for name, dtype in fields)
    )


def load_table(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a file or folder and conform it to the schema of ``table``."""
    single_line = spark.conf.get(SINGLE_LINE_CSV_KEY, "false").lower() == "true"
    return conform_to_schema(
        spark.read.load(path, format=fmt, **_read_options(fmt, single_line)), table
    )


def locate_input(spark: SparkSession, input_dir: str, table: str) -> tuple[str, str]:
    """Return the path and format of ``<table>.parquet`` or ``<table>.csv`` in ``input_dir``."""
    for fmt in FORMATS:
        path = f"{input_dir}/{table}.{fmt}"
        if exists(spark, path):
            return path, fmt
    raise FileNotFoundError(
        f"{input_dir} holds neither {table}.parquet nor {table}.csv"
    )


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one table from ``input_dir``."""
    path, fmt = locate_input(spark, input_dir, table)
    return load_table(spark, path, table, fmt)


def read_result(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_results``."""
    line_sep_options = {"lineSep": "\n"} if fmt == "csv" else {}
    return spark.read.load(
        path, format=fmt, schema=schema, **_read_options(fmt), **line_sep_options
    )


def write_results(
    results: Mapping[str, DataFrame],
    folder: str,
    fmt: str = "parquet",
    only: Iterable[str] | None = None,
) -> Results:
    """Write each table, or those in ``only``, to ``folder/<name>`` and return the stored tables.

    Existing tables with the same name are overwritten; the rest of the folder is left unchanged.
    """
    names = list(results if only is None else dict.fromkeys(only))
    for name in names:
        if name not in results or not _RESULT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"Cannot write a result called {name!r}; there are {list(results)}"
            )
    if not names:
        return {}
    spark = results[names[0]].sparkSession
    options = _CSV_WRITE_OPTIONS if fmt == "csv" else {}

    def write_table(name: str) -> DataFrame:
        path = f"{folder}/{name}"
        results[name].write.save(path, format=fmt, mode="overwrite", **options)
        return read_result(spark, path, results[name].schema, fmt)

    return dict(zip(names, map_concurrently(spark, write_table, names), strict=True))


def publish_results(results: Results, output_dir: str | None) -> Results:
    """Write a job's tables as Parquet to ``output_dir``, defaulting to a new shared folder."""
    spark = next(iter(results.values())).sparkSession
    return write_results(results, output_dir or new_work_folder_path(spark, "results"))
