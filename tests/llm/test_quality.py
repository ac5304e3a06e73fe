"""Test counts against brute force, and compression bands on synthetic high- and low-quality text."""

import base64
import random
from dataclasses import replace

from stockwright.llm import reports
from stockwright.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    documents,
    make_empty_documents,
    collect_ordered_column,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows_equal

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def generate_random_base64(size):
    return base64.encodebytes(random.Random(6).randbytes(size)).decode()


def generate_log_lines(count):
    return "\n".join(f"connection accepted on port {port}" for port in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(7)
    parts = [
        "a b c d ",
        "a b c d\n",
        "é",
        "#<",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
        "longerword",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    expected = [
        (i, *brute_force.compute_quality_counts(text)) for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        evaluate_quality(documents(spark, texts)).select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_each_rule_reports_rejection_reason(spark):
    repeated_phrase = generate_prose("chorus", 15)
    cases = {
        generate_prose(1, 19): "too_short",
        generate_prose(1, 20): None,
        f"{repeated_phrase} {generate_prose(2, 70)} {repeated_phrase}": None,
        f"{repeated_phrase} {generate_prose(2, 69)} {repeated_phrase}": "repeated_words",
        generate_log_lines(200): "repetitive",
        generate_random_base64(4000): "incompressible",
        f"{generate_prose(3, 1500)} {generate_log_lines(220)}": "repetitive_chunks",
        f"{generate_prose(3, 1500)} {generate_random_base64(6000)}": "incompressible_chunks",
        f"{generate_prose(3, 3000)} {generate_random_base64(1000)}": None,
    }
    assert collect_ordered_column(
        evaluate_quality(documents(spark, list(cases))), "reason"
    ) == [*cases.values()]


def test_compression_thresholds_depend_on_text_length(spark):
    docs = documents(
        spark,
        [generate_prose(n_words, n_words) for n_words in (20, 60, 300, 2000, 30_000)],
    )
    rows = sorted(evaluate_quality(docs).collect())
    assert all(row.kept for row in rows)
    assert rows[0].compression_ratio > rows[-1].max_ratio
    single_band_rules = replace(QualityRules(), bands=QualityRules().bands[-1:])
    assert not collect_ordered_column(
        evaluate_quality(docs, single_band_rules), "kept"
    )[0]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    evaluated_df = evaluate_quality(docs)
    for row in collect_and_check_annotated_rows(
        evaluated_df, *evaluated_df.columns[evaluated_df.columns.index("n_words") :]
    ):
        assert tuple(
            row[name] for name in COUNT_COLUMNS
        ) == brute_force.compute_quality_counts(row.text)
        assert row.kept == (not row.base_failed) == (row.n_words >= 20)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "kept"),
        [(i, "kept") for i in (4, 5, 6, 6, 7, 7, 8, None)],
    )
    assert evaluate_quality(make_empty_documents(spark)).collect() == []


def test_filtering_evaluates_udf_once(spark, capsys):
    evaluate_quality(documents(spark, ["a"])).filter("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_compression_bands_keep_documents_labelled_high_quality(spark, medium_inputs):
    labels = spark.read.parquet(f"{medium_inputs}/labels.parquet")
    rows = (
        reports.quality_metrics(spark, medium_inputs).join(labels, "doc_id").collect()
    )
    assert all(row.kept for row in rows if row.quality and not row.base_failed)
    assert not all(row.kept for row in rows if not row.quality)
