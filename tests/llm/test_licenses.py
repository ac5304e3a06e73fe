"""Tests that license notices are detected at any offset, despite small edits, with no false positives."""

import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from stockwright.llm import reports
from stockwright.llm.license_notices import Notice, standard_notices
from stockwright.llm.licenses import RetrievalSettings, find_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows_equal


def get_shingles(text):
    return set(brute_force.get_ngrams(re.findall(r"[^\W_]+", text.lower()), 3))


def compute_containment(notice, text):
    return len(get_shingles(notice.text) & get_shingles(text)) / len(
        get_shingles(notice.text)
    )


def test_finds_every_standard_notice_at_its_offset(spark):
    notices = standard_notices()
    notice_texts = [notice.text.upper() for notice in notices]
    texts = [
        f"{generate_prose(i, i)}\n# {text}\n{generate_prose(-i, i % 7)}"
        for i, text in enumerate(notice_texts)
    ]
    actual = {tuple(row) for row in find_licenses(documents(spark, texts)).collect()}
    assert actual == {(i, notice.license, 1.0, i) for i, notice in enumerate(notices)}


@pytest.mark.parametrize(
    "retrieval", [RetrievalSettings(), RetrievalSettings(0.6, rows_per_band=2)]
)
def test_edited_notices_match_brute_force_containment(spark, retrieval):
    notices = [
        Notice(f"L{n}", f"L{n}", generate_prose(f"notice {n}", n))
        for n in (6, 12, 30, 80, 200)
    ]
    texts = [
        f"{generate_prose(i, 13 * i % 50)} {apply_random_edits(notice.text, i % 6, i)} {generate_prose(-i, 20)}"
        for notice in notices
        for i in range(24)
    ]
    containments = [
        (i, n.license, compute_containment(n, text))
        for i, text in enumerate(texts)
        for n in notices
    ]
    expected = [row for row in containments if row[2] >= retrieval.min_containment]
    assert 30 < len(expected) < len(texts)
    matches_df = find_licenses(documents(spark, texts), notices, retrieval)
    assert_rows_equal(matches_df.drop("word_offset"), expected)


def test_reports_only_best_matching_version_per_family(spark):
    paragraph = max(
        (n.text for n in standard_notices() if n.license == "GPL-2.0"), key=len
    )
    matches_df = find_licenses(documents(spark, [f"{paragraph}. All rights reserved."]))
    assert_rows_equal(matches_df.select("license"), [("GPL-2.0",), ("proprietary",)])


def wording(name):
    return max(
        (notice.text for notice in standard_notices() if notice.license == name),
        key=len,
    )


def test_suppresses_related_licenses_only_when_matches_overlap(spark):
    two_clauses = (
        f"{wording('BSD-2-Clause')}: {generate_prose('first two clauses', 53)}"
    )
    three_clauses = (
        f"{two_clauses} Neither the name of the holder {wording('BSD-3-Clause')}."
    )
    gpl_mention = "GNU General Public License, version 3"
    cases = {
        f"{apply_random_edits(wording('LGPL-2.1'), 1, 0)} {generate_prose(0, 2000)} {gpl_mention}": [
            "GPL-3.0",
            "LGPL-2.1",
        ],
        f"{wording('LGPL-2.1')} {wording('GPL-3.0')}": ["GPL-3.0", "LGPL-2.1"],
        f"{wording('GPL-2.0')} {wording('LGPL-3.0')}": ["GPL-2.0", "LGPL-3.0"],
        wording("GPL-2.0").replace("version 2", "version 1"): ["GPL-1.0"],
        wording("GPL-2.0").replace("version 2", "version 7"): [],
        three_clauses: ["BSD-3-Clause"],
        two_clauses: ["BSD-2-Clause"],
        f"{two_clauses} {generate_prose('warranty', 110)} {three_clauses}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "Text: CC BY-SA 4.0. Photos: CC BY-NC-ND 3.0.": [
            "CC-BY-NC-ND-3.0",
            "CC-BY-SA-4.0",
        ],
    }
    expected = [
        (doc_id, name) for doc_id, names in enumerate(cases.values()) for name in names
    ]
    assert_rows_equal(
        find_licenses(documents(spark, list(cases)))["doc_id", "license"], expected
    )


def test_adjacent_notices_of_same_family_match_brute_force(spark):
    rng = random.Random(0)
    notices = standard_notices()
    texts = []
    for doc_id in range(150):
        family_texts = [
            n.text
            for n in notices
            if n.family == ("GNU", "GNU", "BSD", "CC")[doc_id % 4]
        ]
        edited_texts = [
            apply_random_edits(text, rng.randrange(3), rng.random())
            for text in rng.sample(family_texts, 4)
        ]
        texts.append(
            " ".join(
                f"{generate_prose(text, rng.choice([0, 2, 70]))} {text}"
                for text in edited_texts
            )
        )
    matches_per_doc = [brute_force.detect_licenses(text, notices) for text in texts]
    assert sum(len(matches) > 1 for matches in matches_per_doc) > 50
    expected = [
        (doc_id, *row)
        for doc_id, matches in enumerate(matches_per_doc)
        for row in matches
    ]
    assert_rows_equal(find_licenses(documents(spark, texts)), expected)


def test_keeps_ties_and_matches_texts_with_same_id_independently(spark):
    tied_notices = [Notice(name, "twins", "free to copy and share") for name in "AB"]
    matches_df = find_licenses(
        documents(spark, ["Free to copy and share. " * 3000]), tied_notices
    )
    assert_rows_equal(matches_df, [(0, "A", 1.0, 0), (0, "B", 1.0, 0)])
    docs_df = documents(spark, map(wording, ["GPL-2.0", "AGPL-3.0"])).withColumn(
        "doc_id", lit(1)
    )
    assert_rows_equal(
        find_licenses(docs_df).select("license"), [("GPL-2.0",), ("AGPL-3.0",)]
    )


def test_rejects_catalogue_over_size_limit(spark):
    with pytest.raises(ValueError, match="max_catalogue_characters"):
        find_licenses(make_empty_documents(spark), max_catalogue_characters=1000)


def test_band_count_bounds_miss_rate_at_min_similarity(spark):
    for rows_per_band, expected in [(1, 69), (2, 585)]:
        bands = (
            spark.range(1)
            .select(RetrievalSettings(rows_per_band=rows_per_band).bands_for(lit(1)))
            .first()[0]
        )
        assert bands == expected and (1 - 8.0**-rows_per_band) ** bands <= 1e-4


def test_handles_edge_case_rows_and_notices(spark):
    docs_df = make_edge_case_documents(spark).withColumn(
        "text", concat("text", lit(" all rights reserved"))
    )
    offsets = {row.doc_id: row.word_offset for row in find_licenses(docs_df).collect()}
    assert offsets == {
        2: 0,
        3: 0,
        4: 120_000,
        5: 50,
        6: 60,
        7: 50,
        8: 50,
        9: 1,
        None: 50,
    }
    assert find_licenses(
        docs_df, [Notice("x", "x", "all rights"), Notice("y", "y", None)]
    ).isEmpty()
    assert find_licenses(make_empty_documents(spark)).collect() == []


def test_report_covers_every_document_without_python_udfs(spark, small_inputs, capsys):
    texts = dict(
        reports.read_documents(spark, small_inputs).select("doc_id", "text").collect()
    )
    notice_shingles = [
        (notice.license, get_shingles(notice.text)) for notice in standard_notices()
    ]
    report_df = reports.license_scan(spark, small_inputs)
    rows = report_df.collect()
    for row in rows:
        doc_shingles = get_shingles(texts.pop(row.doc_id))
        expected = {
            name
            for name, shingles in notice_shingles
            if len(shingles & doc_shingles) >= 0.8 * len(shingles)
        }
        assert row.licenses == ",".join(sorted(expected))
    assert not texts and any(row.n_licenses for row in rows)
    report_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_report_keeps_licenses_for_null_doc_id(spark, tmp_path):
    docs_df = documents(spark, {None: "All rights reserved.", 1: None})
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(None, "proprietary", 1, 1.0), (1, "", 0, 0.0)]
    assert_rows_equal(reports.license_scan(spark, str(tmp_path)), expected)


def test_findings_match_brute_force_on_sample_corpus(spark, small_inputs):
    docs = reports.read_documents(spark, small_inputs).collect()
    notices = standard_notices()
    expected = [
        (d.doc_id, *row)
        for d in docs
        for row in brute_force.detect_licenses(d.text, notices)
    ]
    assert expected
    assert_rows_equal(reports.license_findings(spark, small_inputs), expected)
