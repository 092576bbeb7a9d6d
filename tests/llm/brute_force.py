"""Brute-force reference implementations of the operators, in plain Python for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, labels = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def jaccard_links(
    sets: Mapping[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    edges = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(sets.items()), 2
    ):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(left_set & right_set)
            if overlap >= threshold * (min_size + max_size - overlap):
                edges[left_id, right_id] = overlap / (min_size + max_size - overlap)
    return edges


def cosine_links(
    rows: Sequence[tuple[int, list[float], int]], threshold: float
) -> list[tuple[int, int]]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.nonzero(
        np.triu(
            (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels),
            1,
        )
    )
    return list(zip(ids[left].tolist(), ids[right].tolist()))


def removed_spans(
    texts: Sequence[Sequence], width: int, keep_first: bool = False
) -> list[list[tuple[int, int]]]:
    """Return the maximal spans covered by duplicate windows in each text (a word tuple or byte string)."""

    def sliding_windows(text: Sequence) -> Iterable[Sequence]:
        return (text[start : start + width] for start in range(len(text) - width + 1))

    counts = Counter(window for text in texts for window in sliding_windows(text))
    seen = set()
    result = []
    for text in texts:
        spans = []
        for start, window in enumerate(sliding_windows(text)):
            if counts[window] == 1:
                continue
            if window in seen or not keep_first:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + width,
                    )
                )
            seen.add(window)
        result.append(spans)
    return result


def remove_spans(text: Sequence, spans: Sequence[tuple[int, int]]) -> Sequence:
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


def min_max_partition_size(sizes: Sequence[int], num_partitions: int) -> int:
    """Return the minimum possible size of the largest partition, searching all contiguous partitionings."""

    @cache
    def solve(start: int, remaining: int) -> int:
        if remaining == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), solve(split, remaining - 1))
            for split in range(start, len(sizes) + 1)
        )

    return solve(0, num_partitions)
