"""Detect credentials in text using regex patterns and entropy.

Known credential formats are matched by regex. In addition, every long run of one character class
is a candidate. A candidate is reported if any sliding window over it reaches the Shannon entropy
threshold for that class, unless it matches the allow-list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from stockwright.llm.frames import map_text_batches, with_struct_fields
from stockwright.llm.text import counts_to_bounds, iter_group_index_batches


class SecretPattern(NamedTuple):
    """A known credential format. The ``value`` group needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An ASCII character set used in keys, with its entropy threshold in bits per character."""

    kind: str
    characters: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)

# Ordered narrowest first. About 99% of random windows in each class reach its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.85),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.3),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.65),
)

# Candidates containing a match are ignored as false positives: placeholders, sequential characters,
# UUIDs, integrity hashes, plain numbers, and words, camelCase names or paths built from them.
ALLOW_LIST = (
    r"(?i:example|sample|placeholder|dummy|changeme|redacted)",
    r"(?i:abcdefgh|01234567|12345678)",
    r"^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$",
    r"^sha(?:1|256|384|512)-",
    r"^[0-9]+$",
    r"^[+/_-]*+(?:(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+(?:[+/_-]++|$))++$",
)

_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, entropy: double>>"
# Sum c * log2(c) in fixed point so that rounding error does not accumulate across a block.
_FIXED_POINT_SCALE = 1 << 32


def _sliding_entropy_sums(data: np.ndarray, window: int) -> np.ndarray:
    """Return the sum of ``c * log2(c)`` over the character counts of each window of ``data``.

    The sum is updated incrementally, since sliding the window only changes the counts of the
    outgoing and incoming characters.
    """
    entry_counts, exit_counts = np.zeros((2, len(data)), np.uint16)
    for distance in range(1, window):
        is_equal = data[distance:] == data[:-distance]
        entry_counts[distance:] += is_equal
        exit_counts[:-distance] += is_equal
    counts = np.arange(window + 1)
    increments = np.diff(
        np.rint(counts * np.log2(counts.clip(1)) * _FIXED_POINT_SCALE).astype(np.int64)
    )
    deltas = increments[entry_counts]
    deltas[window:] -= increments[exit_counts[:-window]]
    return np.cumsum(deltas)[window - 1 :]


def max_window_entropies(candidates: Sequence[str], window: int) -> np.ndarray:
    """Return each ASCII string's maximum window entropy. None may be shorter than ``window``."""
    data = np.frombuffer("".join(candidates).encode("ascii"), np.uint8)
    bounds = counts_to_bounds([len(candidate) for candidate in candidates])
    min_sums = np.full(len(candidates), np.iinfo(np.int64).max)
    for candidate_idx, offsets in iter_group_index_batches(
        np.diff(bounds) - window + 1, weight=window
    ):
        starts = bounds[candidate_idx] + offsets
        sums = _sliding_entropy_sums(data[starts[0] : starts[-1] + window], window)
        np.minimum.at(min_sums, candidate_idx, sums[starts - starts[0]])
    return np.log2(window) - min_sums / (window * _FIXED_POINT_SCALE)


def _find_high_entropy_spans(
    texts: list[str], char_class: CharacterClass, allow_list: Sequence[str]
) -> Iterator[tuple[int, re.Match, float]]:
    regex = re.compile(f"[{char_class.characters}]{{{char_class.window},}}")
    candidates = [
        (row, match) for row, text in enumerate(texts) for match in regex.finditer(text)
    ]
    entropies = max_window_entropies(
        [match[0] for _, match in candidates], char_class.window
    )
    for (row, match), entropy in zip(candidates, entropies.tolist()):
        if entropy >= char_class.min_entropy and not any(
            re.search(p, match[0]) for p in allow_list
        ):
            yield row, match, entropy


def _scan(
    block: list[bytes],
    patterns: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> list[list[tuple]]:
    texts = [text.decode(errors="replace") for text in block]
    spans = [[] for _ in texts]
    covered = [np.zeros(len(text), bool) for text in texts]

    def add_finding(
        row: int, kind: str, match: re.Match, entropy: float | None
    ) -> None:
        spans[row].append((kind, *match.span(), entropy))
        covered[row][slice(*match.span())] = True

    for secret_pattern in patterns:
        regex = re.compile(secret_pattern.pattern, re.ASCII)
        for row, text in enumerate(texts):
            for match in regex.finditer(text):
                if len(match["value"]) >= secret_pattern.min_length:
                    add_finding(row, secret_pattern.kind, match, None)
    for char_class in classes:
        for row, match, entropy in _find_high_entropy_spans(
            texts, char_class, allow_list
        ):
            if not covered[row][slice(*match.span())].all():
                add_finding(row, char_class.kind, match, entropy)
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and maximum ``entropy`` of each finding.

    Offsets are zero-based code points, with ``end`` exclusive. Findings are sorted by start, with
    ties broken by the order in which their kinds are listed. Findings from ``patterns`` span the
    whole match, have null entropy and are never suppressed. A high-entropy span is dropped if
    earlier findings fully cover it.

    Each row is scanned independently and in full, so duplicate rows get identical results and
    nulls in other columns pass through. Null and empty texts have no findings. Empty input gives
    empty output, and an existing ``secrets`` column is overwritten.
    """
    findings = map_text_batches(
        lambda texts: [_scan(texts, patterns, classes, allow_list)], _SCHEMA, text_col
    )
    return with_struct_fields(docs, findings)
