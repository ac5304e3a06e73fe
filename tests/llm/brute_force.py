"""Brute-force reference implementations of the corpus operators, used to verify results."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, groupby, product

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return set(get_ngrams(words, min(5, len(words)))) if words else set()


def find_near_duplicates(
    texts: Mapping[int, str | None], min_jaccard_percent: int
) -> list[tuple]:
    """Cluster by Jaccard similarity; return (id, shingle count, cluster's min id, is min id) rows."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= min_jaccard_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def remove_repeated_substrings(
    texts: Sequence[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Remove every repeated byte window; return each text's removed ranges and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(data) - length + 1) for data in encoded]
    window_counts = Counter(
        data[pos : pos + length]
        for data, offsets in zip(encoded, starts)
        for pos in offsets
    )
    results = []
    for data, offsets in zip(encoded, starts):
        covered = bytearray(len(data))
        for pos in offsets:
            if window_counts[data[pos : pos + length]] > 1:
                covered[pos : pos + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", covered)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_removed in zip(data, covered) if not is_removed
                ),
            )
        )
    return results


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    covered = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every credential that matches a known pattern."""
    rules = (
        (
            "assign",
            re.compile(_SECRET_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: Sequence) -> float:
    probabilities = [
        len(list(group)) / len(window) for _, group in groupby(sorted(window))
    ]
    return -sum(p * math.log2(p) for p in probabilities)


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, volume: float, max_copies: int
) -> dict:
    """Compute each source's target size, iteratively redistributing the excess of capped sources."""
    targets = dict.fromkeys(sizes, 0.0)
    excess = volume * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights.get(source)}
    while excess > 1e-9 and uncapped_sources:
        per_weight = excess / sum(weights[source] for source in uncapped_sources)
        excess = 0.0
        for source in list(uncapped_sources):
            targets[source] += per_weight * weights[source]
            if targets[source] > max_copies * sizes[source]:
                excess += targets[source] - max_copies * sizes[source]
                targets[source] = float(max_copies * sizes[source])
                uncapped_sources.remove(source)
    return targets


def find_periodic_runs(items, min_length=12):
    """Return (start, length, smallest period) for each run, checking all periods and positions."""
    item_ids = {item: i for i, item in enumerate(items)}
    values = np.array([item_ids[item] for item in items])
    periods = {}
    for period in range(1, len(values) // 2 + 1):
        repeats = np.concatenate(
            [[False], values[period:] == values[:-period], [False]]
        )
        for start, end in (
            np.flatnonzero(repeats[1:] != repeats[:-1]).reshape(-1, 2).tolist()
        ):
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_periodic_runs(text, min_length=12):
    """Return the periodic word runs and the text with each run collapsed to its first period."""
    words = (text or "").encode().split()
    runs = find_periodic_runs(words, min_length)
    dropped = {
        start + offset
        for start, length, period in runs
        for offset in range(period, length)
    }
    return (
        runs,
        b" ".join(
            word for pos, word in enumerate(words) if pos not in dropped
        ).decode(),
    )


def compute_run_digests(text):
    runs, collapsed = collapse_periodic_runs(text)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        hashlib.sha256(value.encode()).hexdigest() for value in (lines, collapsed)
    )
    n_words, n_remaining = (
        len((value or "").encode().split()) for value in (text, collapsed)
    )
    return len(runs), *longest_stats, *digests, n_words, n_words - n_remaining


def _tokenize_for_leakage(text):
    return re.findall(r"[ぁ-ヿ一-鿿]|[^\W_ぁ-ヿ一-鿿]+", (text or "").lower())


def _find_covered_positions(tokens, positions, passage_ngrams, n):
    windows = zip(
        get_ngrams(positions, n),
        get_ngrams(tokens[positions.start : positions.stop], n),
    )
    return {
        pos for window, ngram in windows if ngram in passage_ngrams[n] for pos in window
    }


def _find_leaked_positions(tokens, parts, positions, passage_ngrams, rules):
    n = min(rules.run_words, len(positions))
    verbatim_hits = _find_covered_positions(tokens, positions, passage_ngrams, n)
    if verbatim_hits and len(positions) == len(tokens):
        short_part_hits = [
            _find_covered_positions(tokens, part, passage_ngrams, len(part))
            for part in parts
            if 0 < len(part) < n
        ]
        covered = verbatim_hits.union(*short_part_hits)
        if all(
            len(covered & set(part)) >= rules.min_overlap * len(part) for part in parts
        ):
            return covered
    if len(verbatim_hits) >= rules.sure_words:
        return verbatim_hits
    bigram_hits = _find_covered_positions(tokens, positions, passage_ngrams, 2)
    if len(positions) >= rules.sure_words and len(
        bigram_hits
    ) >= rules.min_overlap * len(positions):
        return bigram_hits
    return set()


def find_leaks(texts, items, rules):
    """Yield (doc id, item, overlaps, match type), comparing every passage with every item chunk."""
    tokenized_items = [
        (name, *map(_tokenize_for_leakage, parts)) for name, *parts in set(items)
    ]
    for doc_id, text in texts:
        doc_tokens = _tokenize_for_leakage(text)
        passages = [
            doc_tokens[pos : pos + 129]
            for pos in range(0, max(len(doc_tokens) - 65, 1), 64)
        ]
        ngram_sizes = range(1, rules.run_words + 1)
        passages = [
            {n: set(get_ngrams(passage, n)) for n in ngram_sizes}
            for passage in passages
        ]
        for name, question, answer in tokenized_items:
            item_tokens, leaked = question + answer, set()
            parts = range(len(question)), range(len(question), len(item_tokens))
            last_start = max(len(item_tokens) - 65, 0)
            for start, passage_ngrams in product(
                [*range(0, last_start, 66 - rules.sure_words), last_start], passages
            ):
                positions = range(len(item_tokens))[start : start + 65]
                if len(item_tokens) >= rules.min_words:
                    leaked |= _find_leaked_positions(
                        item_tokens, parts, positions, passage_ngrams, rules
                    )
            if leaked:
                overlaps = [
                    len(leaked & set(part)) / len(part) if part else None
                    for part in parts
                ]
                match_type = (
                    "excerpt"
                    if sum(pos - 1 not in leaked for pos in leaked) == 1
                    else "reworded"
                )
                yield doc_id, name, *overlaps, (
                    "whole" if len(leaked) == len(item_tokens) else match_type
                )


def _find_license_matches(doc_words, notice, min_containment):
    notice_words = re.findall(r"[^\W_]+", notice.text.lower())
    notice_ngrams = get_ngrams(notice_words, 3)
    doc_ngrams = get_ngrams(doc_words, 3)
    distinct_ngrams = list(dict.fromkeys(notice_ngrams))
    prefix = distinct_ngrams[
        : math.floor(len(distinct_ngrams) * (1 - min_containment)) + 1
    ]
    version_positions = [
        pos
        for pos, word in enumerate(notice_words)
        if word in re.findall(r"\d+", notice.license)
    ]
    for start, ngram in enumerate(doc_ngrams):
        if (
            ngram == notice_ngrams[0]
            or ngram in prefix
            and not (start and doc_ngrams[start - 1] in prefix)
        ):
            window = doc_ngrams[
                start : start + math.ceil(len(notice_ngrams) / min_containment)
            ]
            shared = set(window) & set(notice_ngrams)
            has_version = all(
                shared & set(notice_ngrams[max(pos - 2, 0) : pos + 1])
                for pos in version_positions
            )
            if has_version and len(shared) >= min_containment * len(distinct_ngrams):
                score = (
                    notice.lead_in > 0,
                    len(shared),
                    len(shared) / len(distinct_ngrams),
                )
                yield notice, score, start, start + max(map(window.index, shared)) + 3


def detect_licenses(text, notices, min_containment=Fraction(4, 5)):
    """Return (license, containment, offset) rows, checking all notices, offsets and competing matches."""
    doc_words = re.findall(r"[^\W_]+", text.lower())
    matches = [
        match
        for notice in notices
        for match in _find_license_matches(doc_words, notice, min_containment)
    ]
    hits_by_license = defaultdict(list)
    for notice, score, start, end in matches:
        if not any(
            other_notice.family == notice.family and other_score > score
            for other_notice, other_score, other_start, other_end in matches
            if other_start - other_notice.lead_in <= (start + end) // 2 < other_end
        ):
            hits_by_license[notice.license].append((-score[2], start))
    return [
        (name, -min(hits)[0], min(hits)[1]) for name, hits in hits_by_license.items()
    ]
