"""Test that later uploads are archived while earlier ones are analysed, but imported only afterwards."""

from threading import Event

from stockwright.plans import workbooks
from tests.support import assert_rows_equal, make_input_df


def test_second_edition_is_archived_during_first_analysis(spark, tmp_path, monkeypatch):
    archived = {"1": Event(), "2": Event()}
    analysed = []

    def fake_analyse(spark, archive_dir, output_dir):
        assert archived[archive_dir[-1]].is_set() and archived["2"].wait(20)
        analysed.append(archive_dir[-1])

    def summarise_runs(published):
        return spark.range(1).selectExpr(f"'{''.join(analysed)}' AS runs")

    monkeypatch.setattr(
        workbooks,
        "archive_uploads",
        lambda _, archive_dir: archived[archive_dir[-1]].set(),
    )
    monkeypatch.setattr(workbooks, "analyse_workbooks", fake_analyse)
    uploads_df = make_input_df(spark, "workbooks", [])
    editions_df = workbooks._swap_and_rerun(
        uploads_df, str(tmp_path), workbooks.CUTOVER_DATE, summarise_runs
    )
    assert_rows_equal(editions_df, [(1, "1"), (2, "12")])
