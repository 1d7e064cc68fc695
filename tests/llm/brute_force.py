"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sliding_windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def positions_to_spans(positions) -> list[dict]:
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def signals(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(sliding_windows(words, 3))
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def shingles(text: str | None) -> set:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        set(map(" ".join, sliding_windows(words, min(5, len(words)))))
        if words
        else set()
    )


def near_duplicates(texts: dict) -> dict:
    """Cluster texts by Jaccard similarity and return ``(n_shingles, component_id, kept)`` by document ID."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(
        sorted(texts, key=lambda doc_id: len(shingle_sets[doc_id])), 2
    ):
        if (
            shingle_sets[a]
            and 4 * len(shingle_sets[a]) >= 3 * len(shingle_sets[b])
            and components[a] is not components[b]
        ):
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 4 * n_shared >= 3 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    }


def remove_repeated_spans(texts: dict, width: int = 100) -> dict:
    """Return the size in bytes, removed byte count, removed spans and remaining bytes by document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, removed, last_span_end = (texts[doc_id] or "").encode(), set(), 0
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed.update(range(max(start, last_span_end), start + width))
                last_span_end = start + width
            seen.add(data[start : start + width])
        remaining = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        result[doc_id] = (
            len(data),
            len(removed),
            positions_to_spans(removed),
            remaining,
        )
    return result


def find_benchmark_overlaps(
    texts: dict,
    items: dict,
    window_size: int = 13,
    max_substitutions: int = 2,
    min_words: int = 8,
) -> dict:
    """Return the matching benchmark item IDs and overlapping word spans by document ID."""
    result = {}
    for doc_id, text in texts.items():
        doc_words = re.findall(r"[^\W_]+", (text or "").lower())
        matched_ids = set()
        matched_positions = set()
        for item_id, item_text in items.items():
            item_words = re.findall(r"[^\W_]+", (item_text or "").lower())
            width = min(window_size, len(item_words))
            for item_ngram in (
                sliding_windows(item_words, width) if width >= min_words else []
            ):
                for start, doc_ngram in enumerate(sliding_windows(doc_words, width)):
                    if sum(map(str.__ne__, doc_ngram, item_ngram)) <= (
                        max_substitutions if width == window_size else 0
                    ):
                        matched_ids.add(item_id)
                        matched_positions.update(range(start, start + width))
        result[doc_id] = (sorted(matched_ids), positions_to_spans(matched_positions))
    return result
