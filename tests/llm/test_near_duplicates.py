"""Test near-duplicate groups against connected components from an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf

from stockwright.llm import near_duplicates, reports
from stockwright.llm.crowds import remaining_pairs
from stockwright.llm.frames import with_struct_fields
from stockwright.llm.minhash import MinHash, Similarity
from stockwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stockwright.session import session_settings, get_shuffle_partitions
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_empty_documents,
    collect_ordered_column,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows_equal


def make_near_duplicate_texts():
    """Build a dense cluster, two overlapping clusters, a chain, and short and borderline texts."""
    original = generate_prose("original", 120)
    numbered_words = [f"w{i}" for i in range(400)]
    variant = apply_random_edits(original, 5, "cousin")
    texts = [original] * 5 + [
        apply_random_edits(original, 1 + i % 6, i) for i in range(120)
    ]
    texts += [apply_random_edits(variant, 1 + i % 2, -i) for i in range(40)]
    texts += [apply_random_edits(text, 1, text) for text in texts[::4]]
    texts += [" ".join(original.split()[:length]) for length in range(60, 120, 7)]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 200, 7)
    ]
    texts += [" ".join(numbered_words[350 : 350 + length]) for length in (24, 21, 17)]
    texts += [
        "One two",
        "ONE\n\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a",
    ]
    texts += ["", " ", None, *(generate_prose(i, 40) for i in range(20))]
    return dict(zip(random.Random(3).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_connected_components(spark, as_if_huge, percent):
    groups_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_texts()),
        MinHash(Similarity(percent / 100)),
    )
    assert_rows_equal(
        groups_df,
        brute_force.find_near_duplicates(make_near_duplicate_texts(), percent),
    )


def test_similar_texts_below_threshold_yield_few_candidate_pairs(spark):
    template = generate_prose("form letter", 120)
    texts = [f"{template} {generate_prose(i, 18)}" for i in range(2000)] + [
        f"{template} {generate_prose(7, 18)} more"
    ]
    members_df = documents(spark, texts).selectExpr(
        "doc_id AS node", "doc_id AS component", "text"
    )
    pairs = remaining_pairs(members_df, Similarity(0.8)).collect()
    assert (7, 2000) in pairs and len(pairs) < len(texts)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_hub_pair_verification_is_balanced_across_tasks(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    def mock_confirms(similarity, text_a, text_b):
        def count_and_accept_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            with open(
                tmp_path / str(TaskContext.get().taskAttemptId()), "a"
            ) as count_file:
                count_file.write("." * len(left))
            return pa.array([True] * len(left))

        return arrow_udf(count_and_accept_pairs, "boolean")(text_a, text_b)

    monkeypatch.setattr(Similarity, "confirms", mock_confirms)
    # The hub connects the whole cluster, so the prefix filter must not be called.
    monkeypatch.delattr(near_duplicates, "remaining_pairs")
    template = generate_prose("form letter", 300)
    docs = documents(spark, [f"{template} ref{number}" for number in range(6000)])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows_equal(
            near_duplicate_groups(docs).groupBy("component_id").count(), [(0, 6000)]
        )
    pairs_by_task = [count_file.stat().st_size for count_file in tmp_path.iterdir()]
    assert 5999 <= sum(pairs_by_task) < 6600
    assert max(pairs_by_task) < 2 * sum(pairs_by_task) / get_shuffle_partitions(spark)


def test_hub_salting_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_SHARE", 2)
    groups_df = near_duplicate_groups(documents(spark, make_near_duplicate_texts()))
    assert_rows_equal(
        groups_df, brute_force.find_near_duplicates(make_near_duplicate_texts(), 80)
    )


def test_signatures_estimate_jaccard_similarity(spark):
    minhash = MinHash()
    texts = [
        apply_random_edits(generate_prose("base", 400), 3 * i, i) for i in range(12)
    ]
    signatures = collect_ordered_column(
        with_struct_fields(documents(spark, texts), minhash.sketch("text")), "signature"
    )
    base = brute_force.shingles(texts[0])
    for other, signature in zip(map(brute_force.shingles, texts), signatures):
        estimate = np.mean(np.equal(signatures[0], signature))
        assert estimate == pytest.approx(len(base & other) / len(base | other), abs=0.1)
    assert (1 - 0.8**minhash.rows_per_band) ** minhash.bands <= minhash.miss_rate


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = make_edge_case_documents(spark)
    groups_df = near_duplicate_groups(docs).drop("n_shingles")
    ids = [1, 2, 3, 4, 5, 6, 7, 7, 9, None, None]
    assert_rows_equal(
        groups_df, [*((i, i, True) for i in ids), (6, 6, True), (8, 5, False)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"), [(i, "key") for i in ids]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_empty_documents(spark)).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, medium_inputs):
    texts = dict(
        reports.read_documents(spark, medium_inputs).select("doc_id", "text").collect()
    )
    expected = brute_force.find_near_duplicates(texts, 85)
    assert_rows_equal(reports.near_duplicates(spark, medium_inputs), expected)
