"""Compute exact token counts for a SentencePiece BPE model without materialising the tokens.

Texts are split into short chunks that run through a counting transducer in parallel. A chunk's
entry state is not known in advance, so each chunk yields a map from entry states to exit states and
counts. Map composition is associative, so a parallel prefix scan turns them into running totals.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from stockwright.llm.frames import map_text_batches, with_struct_fields
from stockwright.llm.text import (
    counts_to_bounds,
    space_delimited_code_points,
    expand_group_indices,
)
from stockwright.llm.transducer import PADDING, START_STATE, CountingTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_SIZE = 64
_CHUNKS_PER_SCAN = 8192
# A chunk index and an entry state are packed into one integer key: chunk * stride + state.
_CHUNK_KEY_STRIDE = 1 << 32
# Double spaces, a ligature, a control character and a rare symbol help detect unsupported models.
_PROBE_TEXT = " Two  ﬁelds,\tunbelievably 12345 ①\U0001fae8\n"


def compile_tokenizer(model_path: str | None = None) -> CountingTransducer:
    """Compile a model file into a transducer, defaulting to the model in ``$TOKENIZER_DIR``.

    The model must use BPE with byte fallback, prepend a space and apply no normalisation.
    The file is only read on the driver.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    transducer = CountingTransducer(
        {model.id_to_piece(i): -model.get_score(i) for i in regular_ids}
    )
    preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(" ", "▁")
    if not preserves_text or token_counts(transducer, [_PROBE_TEXT.encode()])[0] != len(
        model.encode(_PROBE_TEXT)
    ):
        raise ValueError(
            f"{path} is not a byte-fallback BPE model without normalisation"
        )
    return transducer


def _run_chunks(
    transducer: CountingTransducer, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, ...]:
    """Run each chunk from every possible exit state of the previous chunk.

    Returns the sorted packed (chunk, entry state) keys with their exit states and token counts. In
    prose, states converge within a word, so two iterations suffice. A state that persists, as in a
    long run of one character, is tried speculatively on twice as many later chunks each iteration.
    """
    keys, exit_states, counts = (np.empty(0, np.int64) for _ in range(3))
    pending = np.union1d(
        np.arange(len(chunks)) * _CHUNK_KEY_STRIDE + START_STATE, [entry_state]
    )
    lookahead = 1
    while len(pending):
        chunk_idx, states = np.divmod(pending, _CHUNK_KEY_STRIDE)
        emitted = 0
        for symbols in np.ascontiguousarray(chunks[chunk_idx].T):
            states, deltas = transducer.step(states, symbols)
            emitted = emitted + deltas
        keys, exit_states, counts = map(
            np.append, (keys, exit_states, counts), (pending, states, emitted)
        )
        missing = np.setdiff1d((chunk_idx + 1) * _CHUNK_KEY_STRIDE + states, keys)
        candidates = (
            missing[:, None] + np.arange(lookahead) * _CHUNK_KEY_STRIDE
        ).ravel()
        pending = np.setdiff1d(
            candidates[candidates < len(chunks) * _CHUNK_KEY_STRIDE], keys
        )
        lookahead = min(2 * lookahead, len(chunks))
    order = np.argsort(keys)
    return keys[order], exit_states[order], counts[order]


def _scan(
    transducer: CountingTransducer, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, int]:
    """Return each chunk's token count delta and the final state, starting from ``entry_state``."""
    keys, exit_states, counts = _run_chunks(transducer, chunks, entry_state)
    # Row c is chunk c's map, with one column per entry state pointing to a column of row c + 1.
    bounds = np.searchsorted(keys, np.arange(len(chunks) + 1) * _CHUNK_KEY_STRIDE)
    chunk_idx, column = expand_group_indices(np.diff(bounds))
    transitions, totals = np.zeros((2, len(chunks), column.max() + 1), np.int64)
    next_column = (
        np.searchsorted(keys, (chunk_idx + 1) * _CHUNK_KEY_STRIDE + exit_states)
        - bounds[chunk_idx + 1]
    )
    transitions[chunk_idx, column] = np.where(
        chunk_idx + 1 < len(chunks), next_column, column
    )
    totals[chunk_idx, column] = counts

    # Hillis-Steele scan: each step doubles the number of maps composed in a row.
    for stride in 1 << np.arange((len(chunks) - 1).bit_length()):
        indices = transitions[:-stride]
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], indices, axis=1
        )
        transitions[stride:] = np.take_along_axis(transitions[stride:], indices, axis=1)
    start = np.searchsorted(keys, entry_state)
    return (
        np.diff(totals[:, start], prepend=0),
        exit_states[bounds[-2] + transitions[-1, start]],
    )


def token_counts(transducer: CountingTransducer, texts: list[bytes]) -> np.ndarray:
    """Return the token count of each text in a block."""
    transducer.trim()
    symbol_table = transducer.symbol_table()
    symbol_table[ord(" ")] = symbol_table[ord("▁")]
    code_points = space_delimited_code_points(texts)
    # Every text ends with padding, which resets the transducer to its start state.
    chunk_bounds = counts_to_bounds(code_points.counts // _CHUNK_SIZE + 1)
    symbols = np.full(chunk_bounds[-1] * _CHUNK_SIZE, PADDING, np.uint16)
    for start, codes in zip(chunk_bounds * _CHUNK_SIZE, code_points.rows()):
        if len(codes) > 1:
            symbols[start : start + len(codes)] = symbol_table[codes]

    chunks = symbols.reshape(-1, _CHUNK_SIZE)
    state = START_STATE
    chunk_deltas = []
    for offset in range(0, len(chunks), _CHUNKS_PER_SCAN):
        deltas, state = _scan(
            transducer, chunks[offset : offset + _CHUNKS_PER_SCAN], state
        )
        chunk_deltas.append(deltas)
    return np.add.reduceat(np.concatenate(chunk_deltas), chunk_bounds[:-1])


def count_tokens(
    docs: DataFrame, transducer: CountingTransducer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, special strings such as ``<s>`` are treated as plain text,
    and nothing is truncated. Each row is counted independently, so duplicate rows get identical
    counts and nulls in other columns pass through. Empty input gives empty output, and an existing
    ``n_tokens`` column is overwritten.
    """
    counts = map_text_batches(
        lambda texts: [token_counts(transducer, texts)], "n_tokens long", text_col
    )
    return with_struct_fields(docs, counts)
