"""Pure-Python reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_benchmark_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_benchmark_windows(
    items: list[tuple], size: int = 13
) -> dict[tuple, set[str]]:
    windows = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_benchmark_words(text)]
        for start in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    return dict(windows)


def compute_overlap(
    text: str | None, windows: dict[tuple, set[str]]
) -> tuple[int, int, list[str], list[tuple]]:
    """Return the word count, matched word count, matched item ids and spans (start, end, first word, end word)."""
    matches = find_benchmark_words(text)
    words = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for size in set(map(len, windows)):
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in windows:
                hits.update(range(start, start + size))
                item_ids |= windows[window]
    runs = zip(
        sorted(n for n in hits if n - 1 not in hits),
        sorted(n for n in hits if n + 1 not in hits),
        strict=True,
    )
    spans = [
        (matches[first].start(), matches[last].end(), first, last + 1)
        for first, last in runs
    ]
    return len(words), len(hits), sorted(item_ids), spans


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def shingles(text: str | None, size: int) -> frozenset[tuple]:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    )


def find_component_roots(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_duplicate_groups(
    docs: dict[int, str | None], shingle_size: int, min_percent: int = 80
) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs.items()}

    def is_similar(a: frozenset, b: frozenset) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= min_percent * (
            len(a) + len(b) - n_shared
        )

    roots = find_component_roots(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    pii_patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
