"""Streaming output matches a single batch run despite late rows, duplicates, stops and crashes."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stockwright.plans import forecasting_sql, inventory_sql, streams, streams_sql
from stockwright.session import session_settings, create_small_dataframe
from stockwright.streaming import stored_table, upserts
from stockwright.streaming.basket_pairs import build_basket_pairs_job
from stockwright.streaming.feeds import read_input_stream
from stockwright.streaming.stored_table import StoredTable, keep_latest_by
from tests import odd_rows
from tests.support import (
    NEW_YEAR,
    assert_matches_sql,
    assert_rows_equal,
    write_inputs,
    write_rows,
)
from tests.test_inventory import BASE_SKU_ROW

JOBS = {
    streams.demand_history_upsert: ("demand", forecasting_sql.LATEST_LOADS),
    streams.sku_master_merge: ("sku_changes", inventory_sql.UPDATED_MASTER),
    streams.vendor_totals_upsert: ("inspections", streams_sql.VENDOR_TOTALS),
    streams.stream_demand_features: ("demand", streams_sql.NEXT_WEEK_FEATURES),
    streams.stream_control_alerts: ("inspections", streams_sql.CONTROL_ALERTS),
    streams.stream_run_rule: ("inspections", streams_sql.RUN_STATUS),
    streams.stream_weekly_lead_times: ("lead_times", streams_sql.WEEKLY_LEAD_TIMES),
    streams.stream_stockouts: ("stock_cycles", streams_sql.SERVICE_SHORTFALLS),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(job_dir):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restart_handles_late_and_duplicate_rows(spark, odd_inputs, tmp_path, job):
    table, expected_sql = JOBS[job]
    tables = odd_rows.tables()
    # Control limits are fixed on the first run, so it needs the full first year of inspections.
    initial_rows = [
        row
        for i, row in enumerate(tables[table])
        if i % 2 or (row.get("week", 99) or 0) <= 52
    ]
    inputs = write_inputs(tmp_path / "inputs", **{**tables, table: initial_rows})
    job_dir = tmp_path / "job"
    job(spark, inputs, str(job_dir))

    delete_last_commit(job_dir)
    write_rows(
        job_dir / "inbox" / "late.parquet",
        table,
        tables[table][::2] + initial_rows[:99],
    )
    assert_matches_sql(job(spark, inputs, str(job_dir)), expected_sql, odd_inputs)


@pytest.mark.parametrize(
    "job", [streams.stream_delay_scores, streams.stream_lane_quotes]
)
def test_restart_reuses_saved_model_without_duplicating_rows(
    spark, odd_inputs, empty_inputs, tmp_path, job
):
    first_run_rows = job(spark, odd_inputs, str(tmp_path)).collect()
    model_json = (tmp_path / "model.json").read_text()
    delete_last_commit(tmp_path)
    assert_rows_equal(job(spark, empty_inputs, str(tmp_path)), first_run_rows)
    assert (tmp_path / "model.json").read_text() == model_json


def test_restart_preserves_policy_after_sku_master_changes(spark, tmp_path):
    def make_cycle_row(cycle_id):
        return {"cycle_id": cycle_id, "sku_id": "A", "lead_time_demand": 150}

    def run_job(run_name, sku_row):
        inputs = write_inputs(
            tmp_path / run_name, skus=[sku_row], stock_cycles=[make_cycle_row(1)]
        )
        return streams.stream_stockouts(spark, inputs, f"{tmp_path}/job")[
            "cycles", "stockouts"
        ]

    assert_rows_equal(run_job("before", BASE_SKU_ROW), [(1, 1)] * 4)
    write_rows(
        tmp_path / "job" / "inbox" / "later.parquet",
        "stock_cycles",
        [make_cycle_row(2)],
    )
    assert_rows_equal(
        run_job("after", {**BASE_SKU_ROW, "lead_time_days": 30}), [(2, 2)] * 4
    )


def test_null_restatement_of_only_week_removes_series(spark, tmp_path):
    def load_demand(file_index, week, cartons, day_offset):
        row = {"series_id": "s", "week_no": week, "demand_cartons": cartons}
        row["loaded_at"] = NEW_YEAR + timedelta(days=day_offset)
        write_rows(tmp_path / "inbox" / f"{file_index}.parquet", "demand", [row])
        stream_df = read_input_stream(spark, f"{tmp_path}/inbox", "demand")
        return [
            row[:4]
            for row in upserts.build_forecast_features_job(stream_df, f"{tmp_path}/job")
            .catch_up()
            .collect()
        ]

    assert load_demand(0, week=7, cartons=70, day_offset=1) == [("s", 8, 70, None)]
    assert load_demand(1, week=7, cartons=None, day_offset=3) == []
    assert load_demand(2, week=7, cartons=71, day_offset=2) == []


def test_pair_counts_handle_growing_basket_and_failed_commit(
    spark, tmp_path, monkeypatch
):
    def write_baskets(name, baskets):
        rows = [
            {"txn_id": key, "item": item}
            for key, items in baskets.items()
            for item in items
        ]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", "basket_lines", rows)

    def run_job():
        stream_df = read_input_stream(spark, f"{tmp_path}/inbox", "basket_lines")
        return build_basket_pairs_job(
            stream_df, f"{tmp_path}/job", min_baskets=2
        ).catch_up()

    write_baskets("first", {"small": "abc", "growing": "ab", "split": "c"})
    assert_rows_equal(run_job(), [("a", "b", 2)])

    def fail_members_commit(
        spark, path, value, original_write_json=stored_table.write_json
    ):
        if "/members/" in path:
            raise OSError("a failure made up for the test")
        original_write_json(spark, path, value)

    write_baskets(
        "second", {"small": "a", "growing": ["c", *map(str, range(40))], "split": "b"}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(stored_table, "write_json", fail_members_commit)
        run_job()
    assert_rows_equal(run_job(), [("a", "b", 2), ("a", "c", 2), ("b", "c", 3)])


def test_stored_table_compacts_directories_and_commits_idempotently(spark, tmp_path):
    schema = "key int, value int"
    table = StoredTable(spark, str(tmp_path), schema, keep_latest_by("key"))
    assert table.read().count() == 0
    for batch_id in range(9):
        table.commit(
            create_small_dataframe(spark, [(batch_id % 3, batch_id)], schema), batch_id
        )
    assert_rows_equal(
        table.commit(create_small_dataframe(spark, [(0, -1)], schema), 8), [(2, 8)]
    )
    assert_rows_equal(table.read(), [(0, 6), (1, 7), (2, 8)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    with pytest.raises(RuntimeError, match="checkpoint is older"):
        table.commit(create_small_dataframe(spark, [], schema), 0)


def test_stored_table_expires_only_its_own_superseded_directories(spark, tmp_path):
    def commit_and_list_versions(table, batch_ids):
        for batch_id in batch_ids:
            table.commit(spark.range(batch_id, batch_id + 1), batch_id)
        return sorted(
            int(version_dir.name[1:10]) for version_dir in tmp_path.glob("v*")
        )

    commit_and_list_versions(StoredTable(spark, str(tmp_path), "id long"), range(2))
    table = StoredTable(spark, str(tmp_path), "id long", grace_seconds=0)
    assert commit_and_list_versions(table, range(2, 8)) == [1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert commit_and_list_versions(table, [8, 9]) == [1, 2, 8, 9, 10]
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(10)])


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Record the Parquet scan's output row count for each lookup that filters by key hash."""
    row_counts = []

    def record_scan_count(df):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        row_counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(stored_table, "materialize", record_scan_count)
    return row_counts


def test_lookup_of_few_keys_scans_small_fraction_of_table(
    spark, tmp_path, rows_scanned
):
    history_df = spark.range(200_000).selectExpr("string(id % 10000) AS key", "id")
    table = StoredTable(spark, str(tmp_path), history_df.schema, key="key")
    for batch_id in range(2):
        table.commit(history_df, batch_id)
    assert (
        table.matching(
            create_small_dataframe(spark, [("0",), ("9999",)], "key string")
        ).count()
        == 80
    )
    assert 80 <= rows_scanned[0] < 0.05 * 400_000
    assert table.matching(create_small_dataframe(spark, [], "key string")).isEmpty()


def test_lookup_of_scattered_keys_scans_small_fraction_of_table(
    spark, tmp_path, rows_scanned
):
    history_df = spark.range(4_000_000).selectExpr("id % 2000000 AS key", "id")
    table = StoredTable(spark, str(tmp_path), history_df.schema, key="key")
    table.commit(history_df, 0)
    matched_df = table.matching(spark.range(0, 2_000_000, 2000).toDF("key"))
    assert_rows_equal(
        matched_df, [(i % 2_000_000, i) for i in range(0, 4_000_000, 2000)]
    )
    assert rows_scanned[0] < 0.08 * 4_000_000

    assert table.matching(spark.range(0, 2_000_000, 20).toDF("key")).count() == 200_000
    assert len(rows_scanned) == 1


def test_lookup_finds_rows_written_without_key_hash(spark, tmp_path, rows_scanned):
    history_df = spark.range(50_000).selectExpr("id % 1000 AS key", "id")
    StoredTable(spark, str(tmp_path), history_df.schema).commit(history_df, 0)
    table = StoredTable(spark, str(tmp_path), history_df.schema, key="key")
    table.commit(history_df, 1)
    assert table.matching(spark.range(0, 1000, 100).toDF("key")).count() == 1000
    assert rows_scanned
