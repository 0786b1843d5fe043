"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from math import log10

import duckdb
import pyarrow as pa
from xxhash import xxh64_intdigest

from farehouse.specs import load_spec_sql
from tests.llm.corpora import Doc


def run_spec_sql(query: Callable, docs: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        return pa.table(conn.sql(load_spec_sql(query)))


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def components(
    nodes: Iterable[int], is_adjacent: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    unvisited, roots = set(nodes), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbours
            component += neighbours
        roots |= dict.fromkeys(component, component[0])
    return roots


def find_identifier_spans(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(get_reversed_digits(value)) <= 19
            and is_luhn_valid(get_reversed_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_substrings(docs: Sequence[Doc], window_bytes: int) -> list[tuple]:
    """Return (doc_id, original byte length, removed spans, remaining bytes) for each input row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_bytes + 1):
            if content[start : start + window_bytes] in seen:
                duplicate_mask[start : start + window_bytes] = b"x" * window_bytes
            seen.add(content[start : start + window_bytes])
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            remaining_bytes,
        )
    return [results[doc[:2]] for doc in docs]


def mix_targets(docs: Sequence[Doc]) -> dict[str | None, float]:
    word_counts = Counter()
    for doc in docs:
        word_counts[doc.source] += len(words(doc.text))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = word_counts.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3.0 * word_counts[source]
            for source, allocation in allocations.items()
            if allocation > 3 * word_counts[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def unigram_scores(rows: Sequence[tuple[int, str | None, bool]]) -> list[tuple]:
    train_counts = Counter(
        token
        for _, text, held_out in rows
        if not held_out
        for token in [*words(text), None]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    scores = []
    for doc_id, text, held_out in rows:
        token_counts = [train_counts[token] for token in [*words(text), None]]
        log_prob = sum(log10((count + 0.5) / smoothed_total) for count in token_counts)
        scores.append(
            (
                doc_id,
                bool(held_out),
                len(token_counts),
                sum(map(bool, token_counts)),
                train_counts.total(),
                log_prob,
            )
        )
    return scores
