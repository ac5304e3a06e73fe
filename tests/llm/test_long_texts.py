"""Long texts are processed in chunks, which bounds memory usage without changing results."""

import base64
import random
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import text
from stockwright.llm.decontamination import (
    _iter_passage_batches,
    _hash_normalized_words,
)
from stockwright.llm.language import _iter_ngram_hashes
from stockwright.llm.minhash import Similarity
from stockwright.llm.quality import _compute_text_counts
from stockwright.llm.secret_scan import max_window_entropies
from tests.llm.corpus import apply_random_edits, generate_prose

TEXTS = [
    "",
    generate_prose(0, 400),
    " ",
    "one",
    "é字\U0001f527" * 70,
    "so on and " * 50,
    "x" * 999,
    "",
]
WORDS = st.lists(
    st.sampled_from([b"a", b"A", b"b", b"\0", b"\xff", b" ", b" ", b"\n", b"\x1c"])
)


def letter_grams(texts):
    rows = (
        row
        for ngrams in _iter_ngram_hashes(texts, (1, 2, 4))
        for row in enumerate(ngrams.rows())
    )
    return Counter((doc_index, ngram) for doc_index, ngrams in rows for ngram in ngrams)


def passages(texts):
    batches = (
        zip(terms.rows(), *locations)
        for terms, *locations in _iter_passage_batches(_hash_normalized_words(texts))
    )
    return [(row.tolist(), *location) for batch in batches for row, *location in batch]


def entropies(texts):
    return max_window_entropies(
        [data.hex() for data in texts if len(data) >= 10], 20
    ).tolist()


def word_counts(texts):
    return [list(counts) for counts in _compute_text_counts(texts)]


def shingles(texts):
    return [row.tobytes() for row in Similarity().shingle_hashes(texts).rows()]


def compute_set_overlap(text_a, text_b, width):
    word_lists = (data.lower().split() for data in (text_a, text_b))
    a, b = (
        set(zip(*(words[i:] for i in range(min(width, len(words))))))
        for words in word_lists
    )
    return len(a & b), len(a), len(b)


@pytest.mark.parametrize(
    "compute", [letter_grams, passages, entropies, word_counts, shingles]
)
@pytest.mark.parametrize("step", [1, 7, 300])
def test_results_are_independent_of_chunk_size(monkeypatch, compute, step):
    texts = [string.encode() for string in TEXTS]
    expected = compute(texts)
    monkeypatch.setattr(text, "VALUES_PER_STEP", step)
    assert compute(texts) == expected


@pytest.mark.parametrize(
    "compute",
    [
        lambda texts: sum(
            len(ngrams.values) for ngrams in _iter_ngram_hashes(texts, (2, 3, 4))
        ),
        lambda texts: sum(
            len(doc_indices)
            for _, doc_indices, _ in _iter_passage_batches(
                _hash_normalized_words(texts)
            )
        ),
        entropies,
        word_counts,
        shingles,
    ],
)
def test_peak_memory_is_bounded_relative_to_text_size(monkeypatch, compute):
    monkeypatch.setattr(text, "VALUES_PER_STEP", 1 << 14)
    encoded_data = base64.b64encode(random.Random(0).randbytes(10**6))
    for long_text in (generate_prose(0, 120_000).encode(), encoded_data):
        tracemalloc.start()
        compute([long_text])
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 16 * len(long_text)


@settings(deadline=None, max_examples=500)
@given(WORDS.map(b"".join), WORDS.map(b"".join), st.integers(1, 5))
def test_short_text_overlap_matches_set_overlap(text_a, text_b, width):
    overlap = Similarity(shingle_words=width).overlap(text_a, text_b)
    assert overlap == compute_set_overlap(text_a, text_b, width)


@pytest.mark.parametrize("width", [5, 13])
def test_overlap_is_exact_when_packed_word_ids_exceed_int64(width):
    original = generate_prose("many words", 60_000)
    pair = original.encode(), apply_random_edits(original, 200, 0).encode()
    assert len(set(original.split())) ** width > 2**63
    assert Similarity(shingle_words=width).overlap(*pair) == compute_set_overlap(
        *pair, width
    )
