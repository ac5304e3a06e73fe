"""Test the transducer's token counts against SentencePiece."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import reports
from stockwright.llm import transducer as compiled
from stockwright.llm.token_counts import (
    DEFAULT_MODEL,
    compile_tokenizer,
    count_tokens,
    token_counts,
)
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal

ALPHABETS = [
    st.characters(codec="utf-8"),
    "ab ",
    " \n▁",
    "-=*_./",
    "etaoinshr ",
    "оеаин т",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def transducer():
    return compile_tokenizer()


def assert_token_counts_match(transducer, library, texts):
    counts = token_counts(transducer, [text.encode() for text in texts])
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_handles_edge_case_rows(spark, transducer, library):
    for row in collect_and_check_annotated_rows(
        count_tokens(make_edge_case_documents(spark), transducer), "n_tokens"
    ):
        assert row.n_tokens == len(library.encode(row.text or ""))
    assert count_tokens(make_empty_documents(spark), transducer).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(alphabet, max_size=200) for alphabet in ALPHABETS), min_size=1
    )
)
def test_counts_match_sentencepiece_for_any_text(transducer, library, texts):
    assert_token_counts_match(transducer, library, texts)


def test_counts_concatenated_vocabulary_pieces(transducer, library):
    pieces = [library.id_to_piece(i) for i in range(0, len(library), 11)]
    texts = ["".join(pieces[start : start + 7]) for start in range(0, len(pieces), 7)]
    assert_token_counts_match(
        transducer, library, [*texts, *(text.replace("▁", "") for text in texts)]
    )


def test_counts_long_runs_with_prefix_dependent_tokenization(transducer, library):
    runs = [
        prefix + unit * 3001
        for prefix in ("", "x", "xy")
        for unit in ("a", " ", "-", "ab", "the")
    ]
    assert_token_counts_match(transducer, library, [*runs, "b" + "a" * 600_000])


def test_counts_are_correct_after_state_cache_eviction(
    transducer, library, monkeypatch
):
    monkeypatch.setattr(compiled, "_STATES_KEPT", 1)
    for _ in range(2):
        assert_token_counts_match(
            transducer, library, ["<s> Antidisestablishmentarianism </s><0x41>"]
        )


def test_cascading_merges_reduce_token_count():
    small_transducer = compiled.CountingTransducer(
        {"cd": 0, "bcd": 1, "abcd": 2} | dict.fromkeys("▁abcd", 9)
    )
    assert token_counts(
        small_transducer, [b"abc", b"abcd", "abcé".encode()]
    ).tolist() == [4, 2, 6]


def test_rejects_invalid_bpe_merge_ranks():
    with pytest.raises(ValueError, match="Not a BPE vocabulary"):
        compiled.CountingTransducer({"abc": 0, "ab": 1} | dict.fromkeys("abc", 9))


def test_report_matches_sentencepiece_on_sample_corpus(spark, small_inputs, library):
    docs = reports.read_documents(spark, small_inputs).collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(library.encode(row.text)))
        for row in docs
    ]
    assert_rows_equal(
        reports.token_counts(spark, small_inputs), [(*c, c[2] > 4096) for c in counts]
    )
