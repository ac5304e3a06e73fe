"""An interrupted run resumes after its last completed stage and rejects changed inputs."""

import pytest

from stockwright.llm.reports import read_documents
from stockwright.llm.stages import read_completed_stages, run_stages
from tests.llm.corpus import documents, collect_ordered_column


def make_filter_stage(condition):
    return lambda spark, docs, input_dir: docs.filter(condition)


def never_again(spark, docs, input_dir):
    raise AssertionError("A finished stage ran again")


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(**stages):
        docs = read_documents(spark, tmp_path)
        tables = ["documents.parquet"]
        return run_stages(
            docs, list(stages.items()), str(tmp_path), tables, f"{tmp_path}/out"
        )

    documents(spark, "abcdefgh").write.parquet(f"{tmp_path}/documents.parquet")
    return run_pipeline


def test_resume_skips_completed_stages(spark, run, tmp_path):
    with pytest.raises(Exception, match="stopped halfway"):
        run(
            even=make_filter_stage("doc_id % 2 = 0"),
            high=make_filter_stage("raise_error('stopped halfway') IS NULL"),
        )
    assert [
        stage.name for stage in read_completed_stages(spark, f"{tmp_path}/out")
    ] == ["even"]

    assert collect_ordered_column(
        run(even=never_again, high=make_filter_stage("doc_id > 3")), "text"
    ) == ["e", "g"]
    assert collect_ordered_column(run(even=never_again, high=never_again), "text") == [
        "e",
        "g",
    ]
    stage_counts = [
        (s.folder, s.documents) for s in read_completed_stages(spark, f"{tmp_path}/out")
    ]
    assert stage_counts == [("even", 4), ("high-2", 2)]


def test_resume_rejects_changed_stages_or_inputs(spark, run, tmp_path):
    assert run(none=make_filter_stage("false")).collect() == []
    with pytest.raises(ValueError, match="other inputs or stages"):
        run(every=make_filter_stage("true"))
    documents(spark, {8: "i"}).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other inputs or stages"):
        run(none=never_again)
