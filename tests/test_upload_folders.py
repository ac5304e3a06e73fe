"""Bad upload files never fail a job, and replacing the upload folder retrains all six analyses."""

import math
import os
from datetime import datetime

import pytest
from pyarrow.fs import LocalFileSystem

from stockwright.models.trees import BoostingSettings, ForestSettings
from stockwright.operators.delays import filter_labelled_shipments
from stockwright.plans import workbooks
from stockwright.sources import folders
from stockwright.sources.schemas import UPLOAD_SCHEMA
from stockwright.sources.tables import read_input
from stockwright.sources.workbooks import (
    SHEET_TABLES,
    read_folder,
    read_uploads,
    get_sheet_columns,
)
from tests import odd_rows
from tests.spreadsheets import make_workbook
from tests.support import assert_rows_equal, write_inputs

FAST_MODEL_SETTINGS = {
    "forecast_demand": BoostingSettings(trees=2),
    "predict_delays": ForestSettings(trees=4, max_depth=4),
    "model_freight": ForestSettings(trees=3, max_depth=4),
}
EARLY = datetime(2024, 5, 1)
LATE = datetime(2024, 12, 31, 23, 59)
SWAPPED = datetime(2025, 1, 1)
LATIN_1_NAME = os.fsdecode("dépôt".encode("latin-1"))


def make_workbook_for_kind(kind, **tables):
    """Build a workbook of the given kind from table rows. Cells cannot hold NaN or infinity."""

    def to_cell_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    def build_sheet_rows(table):
        headers = list(get_sheet_columns(table))
        return [
            headers,
            *(
                [to_cell_value(row.get(c)) for c in headers]
                for row in tables.get(table, [])
            ),
        ]

    return make_workbook(
        {name: build_sheet_rows(table) for name, table in SHEET_TABLES[kind].items()}
    )


def make_sku_workbook(sku_id):
    return make_workbook_for_kind("inventory", skus=[{"sku_id": sku_id}])


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_upload_row(file_name, kind, uploaded_at, content=None, **tables):
    content = make_workbook_for_kind(kind, **tables) if content is None else content
    return dict(zip(UPLOAD_SCHEMA, (file_name, kind, uploaded_at, content)))


def test_recursive_listing_matches_filesystem(spark, tmp_path):
    files = {f"{n % 12}/_{n % 5}/.{n}": b"x" * n for n in range(200)}
    files |= {
        "a/b/c/d/e/deep": b"",
        "*?[{ %2F:#\n\\": b"odd",
        f"{LATIN_1_NAME}/{LATIN_1_NAME}": b"old",
    }
    folder = write_files(tmp_path / "up loads", files)
    (tmp_path / "up loads" / "empty").mkdir()
    os.utime(f"{folder}/a/b/c/d/e/deep", (0, 86_400.5))

    listing_df = folders.list_files(spark, folder)
    expected = [(os.fsencode(name), len(content)) for name, content in files.items()]
    assert_rows_equal(listing_df["path", "size"], expected)
    nested_file = listing_df.filter("name LIKE '%deep'").first()
    assert nested_file.modified_at == datetime(1970, 1, 2, 0, 0, 0, 500_000)
    contents = dict(
        folders.read_file_contents(listing_df, folder)["name", "content"].collect()
    )
    assert contents.pop(r"d\xe9p\xf4t/d\xe9p\xf4t") == files.pop(
        f"{LATIN_1_NAME}/{LATIN_1_NAME}"
    )
    assert contents == files


def test_folders_are_listed_on_executors_not_driver(spark, tmp_path, monkeypatch):
    driver_pid = os.getpid()
    original_entries = folders._entries

    def list_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("A folder was listed outside a task")
        return original_entries(*args)

    monkeypatch.setattr(folders, "_entries", list_on_executor_only)
    folder = write_files(tmp_path, {f"{n}/file": b"" for n in range(30)})
    assert folders.list_files(spark, folder).count() == 30
    with pytest.raises(FileNotFoundError):
        folders.list_files(spark, f"{folder}/mistyped")


def test_listing_error_is_reported_for_subfolder_but_raised_for_root(tmp_path):
    (entry,) = folders._entries(LocalFileSystem(), bytes(tmp_path), b"gone \xff")
    assert entry[1:4] == (r"gone \xff", False, None)
    with pytest.raises(FileNotFoundError):
        list(folders._entries(LocalFileSystem(), bytes(tmp_path / "gone"), b""))


def test_import_tolerates_non_utf8_names_symlink_loops_and_unreadable_files(
    spark, tmp_path
):
    names = [
        "kept.xlsx",
        f"{LATIN_1_NAME}.xlsx",
        "vanishes.xlsx",
        f"{LATIN_1_NAME} vanishes",
        "grows.xlsx",
    ]
    files = {name: make_sku_workbook(f"S{n}") for n, name in enumerate(names)} | {
        "film": bytes(50_000)
    }
    folder = write_files(tmp_path / "drop", files)
    os.mkfifo(f"{folder}/pipe.xlsx")
    os.symlink(folder, f"{folder}/circle")

    uploads_df = read_folder(spark, folder, "inventory", max_bytes=20_000)
    for name in names[2:4]:
        os.unlink(f"{folder}/{name}")
    write_files(
        tmp_path / "drop", {"grows.xlsx": bytes(30_000) + make_sku_workbook("grown")}
    )
    skipped_df = workbooks.import_uploads(uploads_df, "inventory", str(tmp_path))
    unreadable_files = [
        "vanishes.xlsx",
        r"d\xe9p\xf4t vanishes",
        "grows.xlsx",
        "film",
        "pipe.xlsx",
    ]
    assert_rows_equal(
        skipped_df["source_file", "status"],
        [(name, "unreadable") for name in unreadable_files],
    )
    assert_rows_equal(
        read_input(spark, str(tmp_path), "skus").select("sku_id"), [("S0",), ("S1",)]
    )


def test_every_file_in_mixed_folder_is_imported_or_reported(spark, tmp_path):
    tables = {table: rows[:40] for table, rows in odd_rows.tables().items()}
    files = {
        f"{kind}/{LATIN_1_NAME}/a.xlsx": make_workbook_for_kind(kind, **tables)
        for kind in SHEET_TABLES
    }
    invalid_files = {
        "manifest": b"",
        "memos/week 1/note.txt": b"",
        "quality/x": b"",
        "quality/y": b"",
    }
    folder = write_files(
        tmp_path / "drop",
        files | invalid_files | {"delays/b.xlsx": make_workbook_for_kind("freight")},
    )
    output_dir = f"{tmp_path}/out"
    assert (
        workbooks.analyse_workbooks(
            spark, folder, output_dir, settings=FAST_MODEL_SETTINGS
        ).count()
        == 24
    )
    for sheets in SHEET_TABLES.values():
        for table in sheets.values():
            assert not read_input(spark, f"{output_dir}/inputs", table).isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/Skipped_Files")[
            "kind", "source_file", "status"
        ].distinct(),
        [
            (None, "manifest", "other_kind"),
            ("memos", "week 1/note.txt", "other_kind"),
            ("quality", "x", "unreadable"),
            ("quality", "y", "unreadable"),
            ("delays", "b.xlsx", "missing_column"),
        ],
    )
    with pytest.raises(FileNotFoundError, match="none of the subfolders"):
        read_uploads(spark, f"{folder}/memos")


def test_import_keeps_latest_row_per_id_and_unions_basket_lines(spark, tmp_path):
    def make_shipment(shipment_id, distance_km, **extra_fields):
        return {"shipment_id": shipment_id, "distance_km": distance_km, **extra_fields}

    def make_basket_lines(*pairs):
        return [{"txn_id": txn_id, "item": item} for txn_id, item in pairs]

    upload_rows = [
        make_upload_row(
            "z", "delays", EARLY, shipments=[make_shipment("late", 1, weather="Fog")]
        ),
        make_upload_row(
            "Z",
            "delays",
            LATE,
            shipments=[make_shipment("late", 2), make_shipment("name", 3)],
        ),
        make_upload_row(
            "é",
            "delays",
            LATE,
            shipments=[make_shipment("name", 4), make_shipment("name ", 5)],
        ),
        make_upload_row(
            "b",
            "delays",
            LATE,
            shipments=[make_shipment(key, 6 + i) for i, key in enumerate("rr")],
        ),
        make_upload_row("c", "delays", LATE, shipments=[make_shipment(None, 8)]),
        make_upload_row("b", "freight", SWAPPED, freight=[make_shipment("r", 9)]),
        make_upload_row(
            "s",
            "segments",
            EARLY,
            basket_lines=make_basket_lines(("t", "bolt"), (None, "nut")),
        ),
        make_upload_row(
            "t", "segments", LATE, basket_lines=make_basket_lines(("t", "nut"))
        ),
    ]
    inputs = write_inputs(tmp_path / "in", logistics_workbooks=upload_rows)
    for kind in ("delays", "segments"):
        uploads_df = read_input(spark, inputs, "logistics_workbooks")
        assert workbooks.import_uploads(uploads_df, kind, str(tmp_path)).isEmpty()
    assert_rows_equal(
        read_input(spark, str(tmp_path), "shipments")[
            "shipment_id", "distance_km", "weather"
        ],
        [("late", 2, None), ("name", 4, None), ("name ", 5, None), ("r", 7, None)],
    )
    basket_lines_df = read_input(spark, str(tmp_path), "basket_lines")["txn_id", "item"]
    assert_rows_equal(basket_lines_df, [("t", "bolt"), ("t", "nut")])


def test_distinguishes_misclassified_uploads_from_invalid_uploads(spark, tmp_path):
    lanes = [{"lane": "a"}, {"lane": "b"}]
    logistics_uploads = [
        make_upload_row("right", "tender", EARLY, lanes=lanes),
        make_upload_row("invoices", "delays", EARLY, make_workbook_for_kind("freight")),
        make_upload_row(
            "lanes", "memo", EARLY, make_workbook_for_kind("tender", lanes=lanes)
        ),
        make_upload_row("skus", "inventory", EARLY, make_sku_workbook("A")),
        make_upload_row("junk", "delays", EARLY, b"junk"),
        make_upload_row(
            "cover", "delays", EARLY, make_workbook({"Cover": [["Hello"]]})
        ),
    ]
    depot_uploads = [make_upload_row("lanes", "demand", EARLY, make_sku_workbook("B"))]
    inputs = write_inputs(
        tmp_path, logistics_workbooks=logistics_uploads, workbooks=depot_uploads
    )
    assert_rows_equal(
        workbooks.find_misclassified_workbooks(spark, inputs),
        [
            ("invoices", "delays", "freight", 0),
            ("lanes", "logistics_workbooks: memo", "tender", 2),
            ("skus", "logistics_workbooks: inventory", "inventory", 1),
            ("lanes", "demand", "inventory", 1),
        ],
    )
