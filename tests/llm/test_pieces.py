"""Test encoding and decoding against SentencePiece, and merges against a sequential BPE."""

import hashlib
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import reports, text
from stockwright.llm.frames import broadcast_model
from stockwright.llm.merges import MergeTable
from stockwright.llm.pieces import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from stockwright.llm.text import RaggedArray, counts_to_bounds
from stockwright.session import create_small_dataframe
from tests.llm.corpus import (
    collect_and_check_annotated_rows,
    documents,
    make_empty_documents,
    collect_ordered_column,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows_equal

ALPHABETS = [
    st.characters(codec="utf-8"),
    "ab ",
    " \n▁",
    "-=*_./",
    "etaoin ",
    "оеаин т",
    ");\r ",
]
TEXTS = st.one_of(*(st.text(alphabet, max_size=300) for alphabet in ALPHABETS))
# Control and unknown token IDs, spaces, and byte-fallback IDs for two- to four-byte characters.
TRICKY_IDS = [
    0,
    1,
    2,
    259,
    264,
    28705,
    *(3 + byte for byte in " é▁\U0001fae8".encode()),
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def assert_token_ids_match(vocabulary, library, texts):
    data = [value if isinstance(value, bytes) else value.encode() for value in texts]
    assert vocabulary.encode(data).to_arrow().to_pylist() == [
        library.encode(x) for x in data
    ]


def apply_reference_bpe(word, scores):
    pieces = list(word)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        pos = min(candidates)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=6), st.integers(0, 4), min_size=8
    ),
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=5), st.integers(1, 70)), min_size=1
    ),
)
def test_merges_match_reference_bpe_for_any_vocabulary(merge_scores, repetitions):
    scores = {"a": 0, "b": 0} | merge_scores
    ids = {piece: token_id for token_id, piece in enumerate(scores)}
    table = MergeTable.of(ids, np.array(list(scores.values())))
    word = "".join(unit * count for unit, count in repetitions)[:600]
    symbols = np.array([ids[character] for character in word], np.int32)
    expected = [ids[piece] for piece in apply_reference_bpe(word, scores)]
    merged = table.merge_words(RaggedArray(symbols, counts_to_bounds([len(word)])))
    assert merged[merged >= 0].tolist() == expected
    assert table.merge_long_word(symbols).tolist() == merged.tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("eth", min_size=1, max_size=4)))
def test_word_deduplication_preserves_merge_results(vocabulary, words):
    symbols = vocabulary.characters[[ord(character) for character in "".join(words)]]
    batch = RaggedArray(symbols, counts_to_bounds([*map(len, words)]))
    merges = vocabulary.merges
    assert merges.merge_each_once(batch).tolist() == merges.merge_words(batch).tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS | st.binary(max_size=12), min_size=1, max_size=6))
def test_encoding_matches_sentencepiece(vocabulary, library, texts):
    assert_token_ids_match(vocabulary, library, texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(TRICKY_IDS) | st.integers(0, 31_999)), min_size=1)
)
def test_decoding_matches_sentencepiece(vocabulary, library, rows):
    batch = RaggedArray(
        np.array(sum(rows, []), np.int32), counts_to_bounds([len(row) for row in rows])
    )
    assert vocabulary.decode(batch) == [
        library.decode(row) if row else "" for row in rows
    ]


def test_encodes_very_long_words(vocabulary, library):
    rng = random.Random(0)
    runs = "".join(rng.choice("-= ") * rng.randint(1, 400) for _ in range(100))
    texts = [unit * 100_001 for unit in (" ", "a", "=", "ha", "\U0001fae8")]
    texts += [
        runs,
        "".join(rng.choices("ACGT", k=700_000)),
        generate_prose(0, 20_000).replace(" ", ""),
    ]
    assert_token_ids_match(vocabulary, library, texts)


@pytest.mark.parametrize("step", [1, 7, 300])
def test_token_ids_are_independent_of_chunk_size(
    vocabulary, library, monkeypatch, step
):
    monkeypatch.setattr(text, "VALUES_PER_STEP", step)
    assert_token_ids_match(
        vocabulary,
        library,
        ["", generate_prose(0, 60), " " * 500, "é字\U0001f527" * 9, "a" * 400],
    )


@pytest.mark.parametrize(
    ("begin", "end"), [(False, False), (True, False), (True, True)]
)
def test_bos_and_eos_tokens(spark, vocabulary, library, begin, end):
    texts = ["", None, "<s> stays text</s>", "", " two ", None]
    encoded_df = encode_texts(
        documents(spark, texts).coalesce(1), vocabulary, begin, end
    )
    expected = [
        library.encode(value or "", add_bos=begin, add_eos=end) for value in texts
    ]
    assert collect_ordered_column(encoded_df, "ids") == expected
    assert collect_ordered_column(decode_ids(encoded_df, vocabulary), "decoded") == [
        x or "" for x in texts
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    round_trip_df = decode_ids(
        encode_texts(make_edge_case_documents(spark), vocabulary, add_end=True),
        vocabulary,
    )
    for row in collect_and_check_annotated_rows(round_trip_df, "ids", "decoded"):
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == (row.text or "")
    assert (
        decode_ids(
            encode_texts(make_empty_documents(spark), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decodes_null_empty_and_out_of_range_ids(spark, vocabulary, library):
    id_lists = [None, [], [264, None, -1, 32_000, 2**40]]
    ids_df = create_small_dataframe(
        spark, enumerate(id_lists), "doc_id int, ids array<long>"
    )
    decoded_df = decode_ids(ids_df, vocabulary)
    assert collect_ordered_column(decoded_df, "decoded") == [
        "",
        "",
        library.decode([264, 0, 0, 0, 0]),
    ]


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="max_pieces"):
        load_vocabulary(max_pieces=31_999)

    # Appending these bytes to a model disables add_dummy_prefix, so no leading space is added.
    no_dummy_prefix = b"\x1a\x02\x18\x00"
    model = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    (tmp_path / "other.model").write_bytes(model + no_dummy_prefix)
    with pytest.raises(ValueError, match="not a byte-fallback BPE model"):
        load_vocabulary(f"{tmp_path}/other.model")


def test_executors_do_not_require_stockwright_or_sentencepiece(
    spark, vocabulary, library
):
    script = (
        "import pickle, sys; sys.modules.update(stockwright=None, sentencepiece=None);"
        "print(pickle.load(open(sys.argv[1], 'rb')).encode([b'far away']).values.tolist())"
    )
    broadcast = broadcast_model(spark, vocabulary)
    output = subprocess.check_output(
        [sys.executable, "-c", script, broadcast._path], text=True
    )
    assert output.strip() == str(library.encode("far away"))


def test_report_matches_sentencepiece_without_shuffle(
    spark, medium_inputs, library, capsys
):
    def build_expected_row(doc):
        ids = library.encode(doc.text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )

    report = reports.token_round_trip(spark, medium_inputs)
    assert_rows_equal(
        report,
        map(build_expected_row, reports.read_documents(spark, medium_inputs).collect()),
    )
    report.explain()
    assert "Exchange" not in capsys.readouterr().out
