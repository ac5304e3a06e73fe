"""Test known secret formats against simple regexes, and sliding entropy against brute force.

All credentials in this file are fake test values.
"""

import base64
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from stockwright.llm import reports
from stockwright.llm.secret_scan import find_secrets, max_window_entropies
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    documents,
    make_empty_documents,
    collect_ordered_column,
    make_edge_case_documents,
)


def find_secret_spans(spark, texts, **options):
    spans_by_doc = collect_ordered_column(
        find_secrets(documents(spark, texts), **options), "secrets"
    )
    return [[span[:3] for span in spans] for spans in spans_by_doc]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcdefgh01", min_size=6, max_size=40), max_size=5),
    st.integers(1, 6),
)
def test_incremental_entropy_matches_brute_force(candidates, window_size):
    expected = [
        max(map(brute_force.entropy, brute_force.get_ngrams(c, window_size)))
        for c in candidates
    ]
    assert max_window_entropies(candidates, window_size).tolist() == pytest.approx(
        expected, abs=1e-7
    )


def test_known_formats_match_reference_regexes(spark):
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſwd",
        "toKen",
        "secret",
        " ",
        "=",
        ":",
        '"',
        "'",
    ]
    parts += ["x", "hunter2", "AKIA", "Z" * 15, "abc123" * 2, "é\U0001f527", "\n"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    expected = [brute_force.find_known_secrets(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert find_secret_spans(spark, texts, classes=()) == expected


@pytest.mark.parametrize(
    ("kind", "encode"),
    [
        ("hex", base64.b16encode),
        ("base32", base64.b32encode),
        ("base64", base64.b64encode),
    ],
)
def test_detects_random_keys_in_each_encoding(spark, kind, encode):
    keys = [encode(random.Random(i).randbytes(30)).decode() for i in range(200)]
    spans_by_doc = find_secret_spans(spark, [f"é use {key} here" for key in keys])
    hits = [
        (f"entropy_{kind}", 6, 6 + len(key)) in spans
        for key, spans in zip(keys, spans_by_doc)
    ]
    assert sum(hits) >= 198


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "A" * 200 + "q7Zp2Lx9Rv4Tn8Wc3Ykm" + "A" * 200
    assert brute_force.entropy(padded) < 1
    assert find_secret_spans(spark, [padded]) == [[("entropy_base64", 0, 420)]]


def test_allow_list_suppresses_false_positives_but_not_known_formats(spark):
    false_positives = [
        "9f1c7e52-3b8a-4d60-a5e4-70c2d9b6f381",
        "sha256-q7Zp2Lx9Rv4Tn8Wc3YkmB5hJ",
        "q7Zp2Lx9Rv4Tn8Wc3YEXAMPLEKEY",
        "quickBrownFoxJumpsOverLazyDog",
        "/usr/lib/jvm/JAVA_HOME/backup2024/python3-wheels",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    ]
    assert not any(find_secret_spans(spark, false_positives))
    assert all(find_secret_spans(spark, false_positives, allow_list=()))
    assert find_secret_spans(spark, ["password = changeme"]) == [[("assign", 0, 19)]]


def test_edge_case_rows_are_fully_scanned(spark):
    docs = make_edge_case_documents(spark)
    assert not any(
        row.secrets
        for row in collect_and_check_annotated_rows(find_secrets(docs), "secrets")
    )
    docs_with_secrets = docs.withColumn("text", concat("text", lit(" token=abc123")))
    for row in find_secrets(docs_with_secrets).collect():
        assert [span[:3] for span in row.secrets] == brute_force.find_known_secrets(
            row.text
        )
    assert find_secrets(make_empty_documents(spark)).collect() == []


def test_report_hashes_known_format_spans(spark, medium_inputs):
    texts = dict(
        reports.read_documents(spark, medium_inputs).select("doc_id", "text").collect()
    )
    rows = reports.secret_scan(spark, medium_inputs).collect()
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_known_secrets(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
