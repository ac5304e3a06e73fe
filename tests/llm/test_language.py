"""Tests for language identification against exact n-gram sets and on held-out texts."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from stockwright.llm import reports
from stockwright.llm.language import (
    _iter_ngram_hashes,
    _popcounts,
    identify_language,
    fit_language_filters,
)
from stockwright.session import create_small_dataframe
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    documents,
    make_empty_documents,
    collect_ordered_column,
    make_edge_case_documents,
    generate_prose,
)

# Ten synthetic languages, so that their bitmasks need two bytes. Nine share an alphabet.
ALPHABETS = {f"l{i}": "aeiouklmnprstv" for i in range(9)} | {"l9": "αβγδεικλο"}


def generate_language_text(language, seed, n_words):
    rng = random.Random(language)
    return generate_prose(
        seed,
        n_words,
        ["".join(rng.choices(ALPHABETS[language], k=3)) for _ in range(20)],
    )


def make_labelled_rows():
    rows = [
        (generate_language_text(lang, i, 200), lang)
        for lang in ALPHABETS
        for i in range(20)
    ]
    rows += [
        (generate_language_text("l1", "wrongly labelled", 200), "l0"),
        (generate_language_text("l3", "most", 2000), "l3"),
    ]
    return rows


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(
        create_small_dataframe(spark, make_labelled_rows(), "text string, lang string")
    )


def plain_grams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return [
        f" {w} "[i : i + n]
        for w in words
        for n in (2, 3, 4)
        for i in range(len(w) + 3 - n)
    ]


def find_typical_ngrams(rows, min_share=2e-6, min_ratio=0.25):
    counts, max_shares = defaultdict(Counter), Counter()
    for text, lang in rows:
        counts[lang].update(plain_grams(text))
    for lang_counts in counts.values():
        total = lang_counts.total()
        max_shares |= {ngram: count / total for ngram, count in lang_counts.items()}
    thresholds = {
        ngram: max(min_share, min_ratio * share) for ngram, share in max_shares.items()
    }
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}
    return {
        lang: {
            ngram
            for ngram, count in lang_counts.items()
            if count / totals[lang] >= thresholds[ngram]
        }
        for lang, lang_counts in counts.items()
    }


def test_masks_popcounts_and_scores_match_exact_sets(spark, filters):
    typical_ngrams = find_typical_ngrams(make_labelled_rows())
    languages = filters.languages
    texts = [
        f"{generate_language_text(a, b, 9)} 42 {generate_language_text(b, a, 4).upper()} xyz"
        for a in languages
        for b in languages
    ]
    ngrams_per_text = list(map(plain_grams, texts))
    hits = np.array(
        [
            [sum(g in typical_ngrams[lang] for g in ngrams) for lang in languages]
            for ngrams in ngrams_per_text
        ]
    )
    hash_chunks = _iter_ngram_hashes([text.encode() for text in texts], filters.orders)
    popcounts = sum(_popcounts(chunk, filters.planes) for chunk in hash_chunks)
    assert popcounts[:, : len(languages)].tolist() == hits.tolist()

    # A padded two-letter word has exactly one 4-gram, so its popcounts equal that 4-gram's mask.
    words = [a + b for a in ALPHABETS["l0"] for b in ALPHABETS["l0"]]
    rows = [
        (f"{word} {word[::-1]}", languages[n % 10]) for n, word in enumerate(words[::2])
    ]
    two_letter_filters = fit_language_filters(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    (fourgrams,) = _iter_ngram_hashes([word.encode() for word in words], [4])
    ngram_sets = list(map(find_typical_ngrams(rows).get, two_letter_filters.languages))
    masks = [[f" {word} " in ngrams for ngrams in ngram_sets] for word in words]
    assert _popcounts(fourgrams, two_letter_filters.planes)[:, :10].tolist() == masks

    fp_rates = filters.false_positive_rates
    expected_scores = (
        hits / np.array([[len(ngrams)] for ngrams in ngrams_per_text]) - fp_rates
    ) / (1 - fp_rates)
    predictions_df = identify_language(documents(spark, texts), filters)
    assert collect_ordered_column(predictions_df, "lang_pred") == [
        languages[i] for i in expected_scores.argmax(axis=1)
    ]
    assert collect_ordered_column(predictions_df, "score") == pytest.approx(
        expected_scores.max(axis=1)
    )


def test_rejects_more_labels_than_max_languages(spark):
    docs_df = spark.range(300).selectExpr("'some words' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="max_languages=256"):
        fit_language_filters(docs_df)
    assert len(fit_language_filters(docs_df, max_languages=300).languages) == 300


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    texts = [
        generate_language_text(lang, f"unseen {i}", 8).upper()
        for lang in ALPHABETS
        for i in range(10)
    ]
    predictions_df = identify_language(documents(spark, texts), filters)
    assert collect_ordered_column(predictions_df, "lang_pred") == [
        lang for lang in ALPHABETS for _ in range(10)
    ]
    assert all(
        0.5 < score <= 1 for score in collect_ordered_column(predictions_df, "score")
    )


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_language_text('l2', 'start', 30_000)} {generate_language_text('l8', 'rest', 60_000)}"
    assert (
        identify_language(documents(spark, [text]), filters).first().lang_pred == "l8"
    )


def test_corrects_for_false_positives_of_saturated_filter(spark, filters):
    planes = filters.planes.copy()
    fp_rates = filters.false_positive_rates.copy()
    planes[0] |= np.random.default_rng(5).random(planes.shape[1]) < 0.95
    fp_rates[0] = 0.95**3
    docs_df = documents(
        spark,
        [
            f"{generate_language_text('l9', 'most', 600)} {generate_language_text('l5', 'least', 300)}"
        ],
    )
    assert (
        identify_language(docs_df, replace(filters, planes=planes)).first().lang_pred
        == "l3"
    )
    corrected_filters = replace(filters, planes=planes, false_positive_rates=fp_rates)
    assert identify_language(docs_df, corrected_filters).first().lang_pred == "l9"


def test_texts_without_letters_or_hits_score_zero(spark, filters):
    predictions_df = identify_language(
        documents(spark, [None, "", "12 + 3 _ ²", "字"]), filters
    )
    assert collect_ordered_column(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "l3",
    ]
    assert collect_ordered_column(predictions_df, "score") == [0.0] * 4


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = make_empty_documents(spark)
    fitted_filters = fit_language_filters(docs_df)
    for row in collect_and_check_annotated_rows(
        identify_language(docs_df, fitted_filters), "lang_pred", "score"
    ):
        assert row.lang_pred == ("aa" if (row.text or "").strip() else "und")
    assert identify_language(empty_df, fitted_filters).collect() == []
    untrained_predictions_df = identify_language(
        docs_df, fit_language_filters(empty_df)
    )
    assert {
        (row.lang_pred, row.score) for row in untrained_predictions_df.collect()
    } == {("und", 0.0)}


def test_held_out_accuracy_on_sample_corpus(spark, medium_inputs):
    true_labels = dict(
        reports.read_documents(spark, medium_inputs).select("doc_id", "lang").collect()
    )
    rows = reports.language_id(spark, medium_inputs).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
