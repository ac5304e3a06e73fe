"""Test source targets against iterative reallocation, and sampling against a serial sampler."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from stockwright.llm import reports
from stockwright.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from stockwright.session import session_settings, create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal


def make_skewed_corpus(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["web", "Wiki", "books", "école", None], [60, 2, 20, 10, 8], k=900
    )
    rows = [
        (i, "w " * int(rng.paretovariate(1.3) * 5), name)
        for i, name in enumerate(sources)
    ]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def make_weights_df(spark, weights):
    return create_small_dataframe(spark, weights, "source string, weight double")


def assert_targets_met(rows, weights, volume, max_copies=2):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in brute_force.compute_mix_targets(
        sizes, weights, volume, max_copies
    ).items():
        group, sampling_rate = by_source[source], target / (sizes[source] or 1)
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= max_copies
            for row in group
        )
        assert abs(sum(row.copies for row in group) - sampling_rate * len(group)) <= 1
        assert abs(sum(row.size * row.copies for row in group) - target) <= max(
            r.size for r in group
        )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    expected = [
        ("Wiki", 5.0),
        ("books", 2.0),
        ("web", 1.0),
        ("école", 5.0),
        (None, 2.0),
    ]
    assert_rows_equal(
        assign_cyclic_weights(make_skewed_corpus(spark), (5, 2, 1)), expected
    )


@pytest.mark.parametrize(("volume", "max_copies"), [(0.2, 1), (1.5, 2), (9, 4)])
def test_each_source_is_within_one_document_of_target(spark, volume, max_copies):
    weights = {"web": 1.0, "Wiki": 5.0, "books": 2.0, None: 2.0}
    settings = {"volume": volume, "max_copies": max_copies}
    plan_df = plan_mix(
        make_skewed_corpus(spark), make_weights_df(spark, weights.items()), **settings
    )
    assert_targets_met(plan_df.collect(), weights, **settings)


@pytest.mark.parametrize("partitions", [1, 23])
def test_sampling_matches_serial_sampler(spark, partitions):
    docs = make_skewed_corpus(spark)
    weights = {"web": 3.0, "Wiki": 5.0, "books": 2.0, None: 0.5}
    # Spark supplies only the random values: a sort key per document and an offset per source.
    sort_key = "xxhash64(7, doc_id, text)"
    offset = "pmod(xxhash64(7, isnull(source), source), 1000000000)"
    groups = defaultdict(list)
    for doc_id, text, source, *hashes in docs.selectExpr(
        "*", sort_key, offset
    ).collect():
        groups[source, Fraction(hashes[1], 10**9)].append(
            (len(text.split()), hashes[0], doc_id)
        )
    sizes = {
        source: sum(size for size, _, _ in group)
        for (source, _), group in groups.items()
    }
    targets = brute_force.compute_mix_targets(sizes, weights, 0.9, 2)
    expected = []
    for (source, position), group in groups.items():
        for _, _, doc_id in sorted(group):
            copies, position = divmod(
                position + Fraction(targets[source]) / sizes[source], 1
            )
            expected.append((doc_id, copies))

    assert {copies for _, copies in expected} == {0, 1, 2}
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        plan_df = plan_mix(docs, make_weights_df(spark, weights.items()), volume=0.9)
        assert_rows_equal(plan_df["doc_id", "copies"], expected)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_skewed_corpus(spark)
    weights = make_weights_df(spark, [("web", 3.0), ("books", 1.0)])
    plan_rows = plan_mix(docs, weights).collect()
    expected = [row[:3] for row in plan_rows for _ in range(row.copies)]
    with session_settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(mix_sources(docs.repartition(7), weights), expected)
    assert Counter(map(tuple, mix_sources(docs, weights, seed=8).collect())) != Counter(
        expected
    )


def test_long_documents_do_not_cause_partition_skew(spark):
    text_expr = "repeat('w ', IF(id % 10 = 0, 2000, 10)) AS text"
    docs = spark.range(2000).selectExpr("id AS doc_id", text_expr, "'web' AS source")
    plan_df = plan_mix(docs, make_weights_df(spark, [("web", 1.0)]))
    words_by_partition = Counter()
    for partition_id, size, _ in plan_df.selectExpr(
        "spark_partition_id()", "size", "copies"
    ).collect():
        words_by_partition[partition_id] += size
    assert max(words_by_partition.values()) < words_by_partition.total() / 3


def test_handles_edge_case_rows_and_weights(spark):
    weights = [
        ("web", 1.0),
        ("web", 2.0),
        (None, 1.0),
        ("", 4.0),
        ("books", float("nan")),
    ]
    weights += [("books", None), ("books", -1.0), ("absent", 9.0)]
    plan_df = plan_mix(
        make_edge_case_documents(spark), make_weights_df(spark, weights), volume=0.003
    )
    rows = collect_and_check_annotated_rows(
        plan_df, "size", "source_size", "target", "copies"
    )
    assert [row.size for row in rows] == [
        len(brute_force.split_words(row.text)) for row in rows
    ]
    assert_targets_met(rows, {"web": 3, None: 1, "": 4}, 0.003)
    empty_df = make_empty_documents(spark)
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_report_samples_150_percent_of_corpus_without_python_udfs(
    spark, medium_inputs, capsys
):
    report = reports.source_mix(spark, medium_inputs)
    rows = report.collect()
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted({r.source for r in rows}))
    }
    assert_targets_met(rows, weights, 1.5)
    assert sum(r.taken for r in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), rel=0.02
    )
    report.explain()
    assert "Python" not in capsys.readouterr().out
