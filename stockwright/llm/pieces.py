"""SentencePiece BPE encoding of texts to token ids, and decoding back to texts.

Each batch of texts is flattened into one symbol array and split into words wherever no vocabulary
piece can span two adjacent symbols. ``merges`` then applies the BPE merges to all words at once.
Decoding concatenates the bytes of the pieces. The vocabulary is broadcast and no text is shuffled.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from stockwright.llm.frames import broadcast_model, map_text_batches, with_struct_fields
from stockwright.llm.merges import WINDOW_SIZE, MergeTable
from stockwright.llm.text import (
    SPACE,
    VALUES_PER_STEP,
    RaggedArray,
    counts_to_bounds,
    run_start_mask,
    steps,
)
from stockwright.llm.token_counts import DEFAULT_MODEL

# Limits the size of the broadcast vocabulary, which takes about 60 bytes per piece.
MAX_PIECES = 1_000_000

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Double spaces, a ligature, a control character and a rare symbol detect unsupported model types.
_PROBE_TEXTS = ["", " ", " Two  ﬁelds,\tunbelievably 12345 ①\U0001fae8\n"]


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as arrays indexed by token id. Use ``load_vocabulary`` to read a model file.

    ``characters`` maps each code point to its id, or to -1 if it falls back to ``byte_ids``.
    Symbols ``a`` and ``b`` can merge into one piece only if ``adjoins[classes[a], classes[b]]``.
    """

    characters: np.ndarray
    byte_ids: np.ndarray
    classes: np.ndarray
    adjoins: np.ndarray
    merges: MergeTable
    surfaces: pa.Array
    opens_word: np.ndarray
    is_control: np.ndarray
    unknown_id: int
    begin_id: int
    end_id: int

    def _symbols(self, texts: list[bytes]) -> RaggedArray:
        """Prefix non-empty texts with a space and map their characters to ids, with byte fallback."""
        prefixed = [f" {_decode_utf8_lossy(text)}" if text else "" for text in texts]
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self.characters.take(code_points, mode="clip")
        bounds = counts_to_bounds([*map(len, prefixed)])
        oov_indices = np.flatnonzero(symbols < 0)
        if not len(oov_indices):
            return RaggedArray(symbols, bounds)
        oov_bytes = np.frombuffer(
            code_points[oov_indices].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        widths = np.ones(len(symbols), np.uint8)
        widths[oov_indices] = np.diff(
            np.flatnonzero(oov_bytes & 0xC0 != 0x80), append=len(oov_bytes)
        )
        symbols = np.repeat(symbols, widths)
        symbols[symbols < 0] = self.byte_ids[oov_bytes]
        return RaggedArray(
            symbols,
            bounds
            + counts_to_bounds(widths[oov_indices] - 1)[
                np.searchsorted(oov_indices, bounds)
            ],
        )

    def _word_bounds(self, symbols: RaggedArray) -> np.ndarray:
        classes = self.classes[symbols.values]
        is_boundary = np.ones(len(symbols.values) + 1, bool)
        for start, end in steps(max(len(classes) - 1, 0)):
            pairs = (
                classes[start:end] * len(self.adjoins) + classes[start + 1 : end + 1]
            )
            is_boundary[start + 1 : end + 1] = ~self.adjoins.ravel()[pairs]
        is_boundary[symbols.bounds] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Encode a batch of texts to token ids, without BOS or EOS tokens."""
        symbols = self._symbols(texts)
        bounds = self._word_bounds(symbols)
        pieces = np.empty_like(symbols.values)
        batch_starts = np.unique(
            np.searchsorted(bounds, [start for start, _ in steps(bounds[-1])])
        )
        for batch_start, batch_end in pairwise(
            [*batch_starts.tolist(), len(bounds) - 1]
        ):
            batch_slice = slice(bounds[batch_start], bounds[batch_end])
            word_lengths = np.diff(bounds[batch_start : batch_end + 1])
            is_short = word_lengths <= WINDOW_SIZE
            in_short_word = np.repeat(is_short, word_lengths)
            short_words = RaggedArray(
                symbols.values[batch_slice][in_short_word],
                counts_to_bounds(word_lengths[is_short]),
            )
            pieces[batch_slice][in_short_word] = self.merges.merge_each_once(
                short_words
            )
            for word_idx in batch_start + np.flatnonzero(~is_short):
                word_slice = slice(bounds[word_idx], bounds[word_idx + 1])
                pieces[word_slice] = self.merges.merge_long_word(
                    symbols.values[word_slice]
                )
        return RaggedArray(pieces, symbols.bounds).where(pieces >= 0)

    def decode(self, id_lists: RaggedArray) -> list[str]:
        """Decode a batch of token id lists, treating out-of-vocabulary ids as the unknown token."""
        vocab_size = len(self.is_control)
        ids = np.where(
            (id_lists.values >= 0) & (id_lists.values < vocab_size),
            id_lists.values,
            self.unknown_id,
        )
        # Control tokens produce no text, but a multi-byte character must not continue across one.
        after_control = np.flatnonzero(self.is_control[ids[:-1]]) + 1
        invalid_continuations = after_control[
            np.isin(ids[after_control], self.byte_ids[0x80:0xC0])
        ]
        ids[invalid_continuations] = self.byte_ids[0xFF]
        content_ids = RaggedArray(ids, id_lists.bounds).where(~self.is_control[ids])

        piece_bytes = pa.LargeListArray.from_arrays(
            content_ids.bounds, self.surfaces.take(content_ids.values)
        )
        texts = pc.binary_join(
            piece_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        first_ids = np.append(content_ids.values, self.unknown_id)[
            content_ids.bounds[:-1]
        ]
        return [
            _decode_utf8_lossy(text[prefix_len:])
            for text, prefix_len in zip(texts, self.opens_word[first_ids].tolist())
        ]


def _build_adjacency(
    piece_ids: dict[str, int], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a class to each character in a multi-character piece and build their adjacency matrix."""
    valid_pieces = (
        piece
        for piece in piece_ids
        if all(character in piece_ids for character in piece)
    )
    adjacent_pairs = {
        (piece_ids[a], piece_ids[b])
        for piece in valid_pieces
        for a, b in pairwise(piece)
    }
    left, right = np.array(list(adjacent_pairs), np.int64).reshape(-1, 2).T
    char_ids = np.union1d(left, right)
    classes = np.zeros(vocab_size, np.int32)
    classes[char_ids] = np.arange(1, len(char_ids) + 1)
    adjacency = np.zeros((len(char_ids) + 1,) * 2, bool)
    adjacency[classes[left], classes[right]] = True
    return classes, adjacency


def _build_vocabulary(model: sentencepiece.SentencePieceProcessor) -> Vocabulary:
    all_ids = list(range(len(model)))
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = {
        model.id_to_piece(i): i
        for i in all_ids
        if not any(check(i) for check in special_token_checks)
    }
    code_point_ids = {
        ord(piece): i for piece, i in piece_ids.items() if len(piece) == 1
    }
    code_point_ids[SPACE] = piece_ids.get(_SPACE_MARK, -1)
    characters = np.full(max(code_point_ids) + 2, -1, np.int32)
    characters[list(code_point_ids)] = list(code_point_ids.values())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    surfaces = {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    surfaces |= {
        i: piece.replace(_SPACE_MARK, " ").encode() for piece, i in piece_ids.items()
    }
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    return Vocabulary(
        characters,
        np.array(byte_ids, np.int32),
        *_build_adjacency(piece_ids, len(model)),
        MergeTable.of(piece_ids, np.array(model.get_score(all_ids))),
        pa.array([surfaces.get(i, b"") for i in all_ids], pa.large_binary()),
        np.isin(
            all_ids, [i for piece, i in piece_ids.items() if piece[0] == _SPACE_MARK]
        ),
        np.array(model.is_control(all_ids)),
        model.unk_id(),
        model.bos_id(),
        model.eos_id(),
    )


def load_vocabulary(
    model_path: str | None = None, max_pieces: int = MAX_PIECES
) -> Vocabulary:
    """Load a vocabulary from ``model_path``, or from the default model in ``TOKENIZER_DIR``.

    The model must use BPE with byte fallback, a dummy prefix space and no normalisation. This is
    validated by comparing encodings of probe texts and every piece against SentencePiece. Other
    models, and those with more than ``max_pieces`` pieces, raise ``ValueError``. Only the driver
    reads the file or needs the SentencePiece library.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if len(model) > max_pieces:
        raise ValueError(f"{path} has {len(model)} pieces, more than max_pieces")
    vocabulary = _build_vocabulary(model)
    probes = [*_PROBE_TEXTS, *model.id_to_piece(list(range(len(model))))]
    actual_ids = (
        vocabulary.encode([probe.encode() for probe in probes]).to_arrow().to_pylist()
    )
    if actual_ids != model.encode(probes, num_threads=1):
        raise ValueError(
            f"{path} is not a byte-fallback BPE model without normalisation"
        )
    return vocabulary


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_begin: bool = False,
    add_end: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, optionally adding BOS and EOS tokens.

    Null and empty texts get only the requested BOS and EOS tokens. Special strings such as ``<s>``
    are treated as plain text, invalid UTF-8 bytes become U+FFFD, and tied merges are applied
    leftmost first. Nothing is truncated, and runtime is linear even for a single very long word.
    Rows are encoded independently, so duplicate rows get identical ids and nulls in other columns
    pass through. Empty input gives empty output, and an existing ``ids`` column is overwritten.
    """
    bos_ids = [vocabulary.begin_id] * add_begin
    eos_ids = [vocabulary.end_id] * add_end
    if -1 in bos_ids + eos_ids:
        raise ValueError("The model lacks the begin or end id that was asked for")
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode(texts: list[bytes]) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        insert_positions = [ids.bounds[:-1]] * add_begin + [ids.bounds[1:]] * add_end
        if insert_positions:
            with_special_tokens = np.insert(
                ids.values,
                np.ravel(insert_positions, "F"),
                (bos_ids + eos_ids) * len(texts),
            )
            ids = RaggedArray(
                with_special_tokens,
                counts_to_bounds(ids.counts + len(insert_positions)),
            )
        return [ids.to_arrow()]

    return with_struct_fields(
        docs, map_text_batches(encode, "ids array<int>", text_col)
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, removing the prefix space added by encoding.

    BOS and EOS tokens produce no text, and each byte piece that is invalid UTF-8 becomes U+FFFD.
    Null and empty lists decode to an empty string; null and out-of-vocabulary ids decode as the
    unknown token. Lists are decoded independently and without truncation, so duplicate rows get
    identical texts and nulls in other columns pass through. Empty input gives empty output, and an
    existing ``decoded`` column is overwritten.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        batch_starts = np.flatnonzero(
            run_start_mask(counts_to_bounds(counts)[:-1] // VALUES_PER_STEP)
        )
        for start, end in pairwise([*batch_starts, len(id_lists)]):
            ids = id_lists[start:end].flatten().fill_null(-1).to_numpy()
            decoded_batch = broadcast_vocab.value.decode(
                RaggedArray(ids, counts_to_bounds(counts[start:end]))
            )
            texts.append(pa.array(decoded_batch, pa.string()))
        return pa.concat_arrays(texts)

    return with_struct_fields(
        df, struct(arrow_udf(decode, "string")(ids_col).alias("decoded"))
    )
