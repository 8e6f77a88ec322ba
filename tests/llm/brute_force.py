"""Brute-force reference implementations of the operators over ``(id, text, ...)`` rows."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import lower, terms, windows, words


def find_repeated_word_positions(rows: list[tuple], window: int) -> list[set[int]]:
    counts = Counter(ngram for row in rows for ngram in windows(words(row[1]), window))
    return [
        {
            start + offset
            for start, ngram in enumerate(windows(words(row[1]), window))
            if counts[ngram] > 1
            for offset in range(window)
        }
        for row in rows
    ]


def find_benchmark_hits(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple[int, list]]:
    """Return the matched word count and matching benchmark item IDs for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in filter(None, windows(terms(text), min(window, len(terms(text))))):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for row in rows:
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(terms(row[1]), width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append((len(matched_positions), sorted(map(str, matched_ids - {None}))))
    return results


def deduplicate_lines(
    rows: list[tuple], min_documents: int = 2, keep_first: bool = True
) -> list[list]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        if (
            len(normalize(line)) < 10
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ):
            return True
        return keep_first and doc_id == min(doc_ids_by_line[normalize(line)] - {None})

    return [
        [line for line in (row[1] or "").split("\n") if should_keep(row[0], line)]
        for row in rows
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(lower(text))
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def connected_components(rows: list[tuple], width: int) -> dict[int, int]:
    """Map each ID to its component's minimum ID, linking pairs with Jaccard similarity >= 0.8."""
    shingles_by_id = {row[0]: shingles(row[1], width) for row in rows}
    parent = {doc_id: doc_id for doc_id in shingles_by_id}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 80 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
            parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingles_by_id}


def compute_mix_targets(word_counts: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate the word budget by weights 5, 2, 1, redistributing any excess over three epochs."""
    sources = sorted(word_counts, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped: dict = {}
    while True:
        remaining_words, uncapped = (
            sum(word_counts.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        words_per_weight = Fraction(remaining_words, sum(map(weights.get, uncapped)))
        targets = {name: words_per_weight * weights[name] for name in uncapped}
        newly_capped = {
            name: 3 * word_counts[name]
            for name in uncapped
            if targets[name] > 3 * word_counts[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (targets | capped).items()}
        capped |= newly_capped


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
