"""Compile a BPE vocabulary into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, gives the same two tokens (Berglund and van der Merwe 2023). A state therefore only needs
the token that would be last if the text ended here, plus any partially matched longer tokens. Each
transition emits a token count delta, which is zero or negative when a character completes a merge.

There are far more states than any corpus visits, so transitions are compiled lazily.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

START_STATE = 0
# Symbols 0 to 4 represent characters that never merge; the symbol's value is its token count.
PADDING = 0
_FALLBACK_SYMBOLS = 5

# Table entries pack the next state (high bits) and biased count (low bits); 0 means not compiled.
_COUNT_BITS = 8
_COUNT_BIAS = 1 << (_COUNT_BITS - 1)
_STATES_KEPT = 50_000


class _PartialToken(NamedTuple):
    """A partially matched token: its prefix, and the token count before it minus the current count.

    Bit ``i`` of ``allowed`` is set if the prefix can still extend to token ``first + i``.
    """

    prefix: str
    first: int
    allowed: int
    before: int


def _last_merge(piece: str, ranks: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the pair that BPE merges to form ``piece``, or None if the piece is unreachable."""
    parts, max_rank = list(piece), -math.inf
    while True:
        rank, idx = min(
            (ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        max_rank = max(max_rank, rank)
        if len(parts) == 2:
            if rank < max_rank:
                raise ValueError(
                    f"Not a BPE vocabulary: {piece!r} ranks before one of its parts"
                )
            return parts[0], parts[1]
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class CountingTransducer:
    """A token-counting transducer for BPE merges applied lowest rank first, leftmost on ties.

    An out-of-vocabulary character falls back to one token per UTF-8 byte.
    """

    def __init__(self, ranks: Mapping[str, float]):
        merges = {
            p: parts for p in ranks if len(p) > 1 and (parts := _last_merge(p, ranks))
        }
        self._alphabet = sorted(set("".join(merges)))
        self._pieces = sorted([*merges, *self._alphabet])
        token_ids = {piece: token for token, piece in enumerate(self._pieces)}
        self._rank = np.array(
            [ranks[p] if p in merges else math.inf for p in self._pieces]
        )
        self._parts = np.array(
            [[token_ids[x] for x in merges.get(p, (p, p))] for p in self._pieces]
        )
        left_edges = [
            (t, *edge) for t in token_ids.values() for edge in self._edge(t, side=0)
        ]
        self._left_edges = [np.array(column) for column in zip(*left_edges)]
        self._single = np.array([ord(piece) for piece in ranks if len(piece) == 1])
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[int | None, tuple[_PartialToken, ...]]] = [(None, ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._followers = {None: (1 << len(self._pieces)) - 1}
        self._table = np.zeros((1, _FALLBACK_SYMBOLS + len(self._alphabet)), np.int32)

    def trim(self) -> None:
        """Bound memory by clearing the state cache when over its limit, invalidating state ids."""
        if len(self._states) > _STATES_KEPT:
            self._forget()

    def symbol_table(self) -> np.ndarray:
        """Return a lookup table from code point to input symbol."""
        utf8_ranges = np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1])
        symbols = np.repeat(
            np.arange(1, _FALLBACK_SYMBOLS, dtype=np.uint16), utf8_ranges
        )
        symbols[self._single] = 1
        symbols[[ord(c) for c in self._alphabet]] = _FALLBACK_SYMBOLS + np.arange(
            len(self._alphabet)
        )
        return symbols

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """Yield each part along one side of a token's merge tree, with its parent's merge rank."""
        yield token, math.inf
        while self._rank[token] < math.inf:
            yield self._parts[token, side], self._rank[token]
            token = self._parts[token, side]

    def _may_follow(self, token: int | None) -> int:
        """Return a bitmask of tokens that can follow ``token`` with no merge across the boundary."""
        if token not in self._followers:
            min_merge_rank = np.full(len(self._pieces), np.nan)
            for part, parent_rank in self._edge(token, side=1):
                merged = np.flatnonzero(
                    (self._parts[:, 0] == part) & (self._rank < parent_rank)
                )
                np.fmin.at(min_merge_rank, self._parts[merged, 1], self._rank[merged])
            follower, part, parent_rank = self._left_edges
            can_follow = np.ones(len(self._pieces), bool)
            can_follow[follower[min_merge_rank[part] <= parent_rank]] = False
            bits = np.packbits(can_follow, bitorder="little").tobytes()
            self._followers[token] = int.from_bytes(bits, "little")
        return self._followers[token]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile one transition, returning the next state and the token count delta."""
        if symbol < _FALLBACK_SYMBOLS:
            return START_STATE, symbol
        last_token, partials = self._states[state]
        next_partials = []
        for prefix, first, allowed, before in (
            *partials,
            ("", 0, self._may_follow(last_token), 0),
        ):
            prefix += self._alphabet[symbol - _FALLBACK_SYMBOLS]
            low = bisect_left(self._pieces, prefix, first)
            high = bisect_left(self._pieces, prefix + chr(sys.maxunicode), low)
            allowed = (allowed >> (low - first)) & ((1 << (high - low)) - 1)
            # The encoding of a text is unique, so exactly one partial token completes.
            if allowed & 1 and self._pieces[low] == prefix:
                last_token, delta, allowed = low, before + 1, allowed - 1
            if allowed:
                next_partials.append((prefix, low, allowed, before))
        next_state = last_token, tuple(
            _PartialToken(*fields, before - delta) for *fields, before in next_partials
        )
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
            if len(self._states) > len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        return self._numbers[next_state], delta

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol, returning the next states and token count deltas."""
        width = self._table.shape[1]
        flat_indices = states.astype(np.intp) * width + symbols
        entries = self._table.take(flat_indices)
        if not entries.all():
            for idx in np.unique(flat_indices[entries == 0]).tolist():
                next_state, delta = self._compile(*divmod(idx, width))
                self._table.flat[idx] = (
                    (next_state << _COUNT_BITS) + delta + _COUNT_BIAS
                )
            entries = self._table.take(flat_indices)
        return entries >> _COUNT_BITS, (entries & (2 * _COUNT_BIAS - 1)) - _COUNT_BIAS
