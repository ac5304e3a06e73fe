"""Tests for schema enforcement on read, lossless exports and shared storage."""

import math
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from stockwright.operators.profiling import profile_columns
from stockwright.session import session_settings, create_small_dataframe
from stockwright.sources import storage
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.tables import (
    SINGLE_LINE_CSV_KEY,
    MissingColumnsError,
    conform_to_schema,
    read_input,
    write_results,
)
from tests.support import assert_rows_equal


def test_columns_are_matched_by_name_and_cast(spark, tmp_path):
    text = 'note,scanned_at,item,txn_id\r\nx,2024-03-10 02:30:00,"a,b",007\r\n,2024-01-01,,8\r\n'
    (tmp_path / "basket_lines.csv").write_text(text, newline="")
    lines = read_input(spark, str(tmp_path), "basket_lines")
    assert dict(lines.dtypes) == SCHEMAS["basket_lines"]
    assert_rows_equal(
        lines,
        [
            ("007", "a,b", datetime(2024, 3, 10, 2, 30)),
            ("8", None, datetime(2024, 1, 1)),
        ],
    )


def test_integral_decimals_load_as_integers_but_fractions_fail(spark, tmp_path):
    def load_cycles(*demands):
        lines = [f"1,1.0,{demand},2024-01-01" for demand in demands]
        text = "\n".join([",".join(SCHEMAS["stock_cycles"]), *lines])
        (tmp_path / "stock_cycles.csv").write_text(text)
        return read_input(spark, str(tmp_path), "stock_cycles")[
            "sku_id", "lead_time_demand"
        ]

    cases = {
        "12.0": 12,
        "-30.00": -30,
        "100": 100,
        f"{2**62 + 1}.0": 2**62 + 1,
        "": None,
    }
    assert_rows_equal(load_cycles(*cases), [("1.0", value) for value in cases.values()])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_cycles("12.5").collect()


def test_single_line_csv_is_splittable(spark, tmp_path):
    lines = [f'{i},"a,""{i}""",2024-01-01' for i in range(2000)]
    (tmp_path / "basket_lines.csv").write_text(
        "\n".join(["txn_id,item,scanned_at", *lines])
    )
    expected = read_input(spark, str(tmp_path), "basket_lines").collect()
    settings = {SINGLE_LINE_CSV_KEY: "true", "spark.sql.files.maxPartitionBytes": "10k"}
    with session_settings(spark, settings):
        partitioned_df = read_input(spark, str(tmp_path), "basket_lines")
        assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows_equal(partitioned_df, expected)


def test_column_profile_with_null_and_non_finite_values(spark):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("", math.nan),
        (None, math.inf),
        (None, None),
        (None, None),
    ]
    assert_rows_equal(
        profile_columns(create_small_dataframe(spark, rows, "name string, x double")),
        [("name", 6, 2, 3, 0), ("x", 6, 2, 2, 2)],
    )


def test_errors_identify_missing_columns_and_files(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError,
        match="'basket_lines' lacks the columns: txn_id, scanned_at",
    ):
        conform_to_schema(spark.range(1).toDF("item"), "basket_lines")
    with pytest.raises(FileNotFoundError, match="skus.parquet"):
        read_input(spark, str(tmp_path), "skus")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_round_trip_is_lossless(spark, tmp_path, fmt):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        ",",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "\t",
        "\0",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "é\U0001f527",
        "﻿x",
        "long " * 50_000,
    ]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (
            text,
            numbers[i % len(numbers)],
            2**63 - 1 - i,
            date(2024, 2, 29),
            timestamp,
            text,
        )
        for i, text in enumerate(texts)
    ]
    schema = "head string, x double, n bigint, day date, at timestamp_ntz, tail string"
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    stored = write_results({"table": df}, str(tmp_path), fmt)["table"]
    assert_rows_equal(stored, rows, tolerance=0)


def test_only_selected_tables_are_written_and_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for size in (5, 2):
        tables = {"chosen": spark.range(size), "other": spark.range(1)}
        stored = write_results(tables, str(tmp_path), "csv", only=["chosen"])
        assert stored["chosen"].count() == size
    assert sorted(path.name for path in tmp_path.iterdir()) == ["chosen", "notes.txt"]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_write_results_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Cannot write"):
        write_results({name: spark.range(1)}, f"{tmp_path}/a/b/c")


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_work_folder_path(spark, "job").startswith(
        f"{checkpoint_dir}/job-"
    )
    materialized_df = storage.materialize(spark.range(3))
    assert storage.materialize(materialized_df) is materialized_df
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert checkpoint_dirs == [folder] and folder.startswith("file:///")


def test_control_files_are_fully_overwritten(spark, tmp_path):
    path = f"{tmp_path}/new/state.json"
    assert storage.read_json(spark, path) is None
    for value in ({"levels": ["é" * 5000]}, [0.1]):
        storage.write_json(spark, path, value)
        assert storage.read_json(spark, path) == value
    assert [file.name for file in (tmp_path / "new").glob("[!.]*")] == ["state.json"]
