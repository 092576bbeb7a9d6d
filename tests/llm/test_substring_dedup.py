from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipeguard.llm import spans
from swipeguard.llm.hashing import MULTIPLIERS, RollingHash
from swipeguard.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    as_pairs,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)


@given(st.lists(st.integers(0, 2**64 - 1), max_size=12), st.integers(1, 5))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, width):
    windows = (
        values[start : start + width] for start in range(len(values) - width + 1)
    )
    expected = [
        sum(value * MULTIPLIERS[0] ** power for power, value in enumerate(window))
        % 2**64
        for window in windows
    ]
    assert RollingHash()(np.array(values, np.uint64), width).tolist() == expected


@pytest.mark.parametrize("fan_out", [3, 1000])
def test_spans_match_brute_force_across_chunks_and_buckets(spark, monkeypatch, fan_out):
    for name, value in {
        "RECORDS_AT_ONCE": 300,
        "RECORDS_PER_BUCKET": 400,
        "MAX_FAN_OUT": fan_out,
    }.items():
        monkeypatch.setattr(spans, name, value)
    rng = random.Random(6)
    frequent_text = generate_text(rng, 30)
    passage = generate_text(rng, 12)
    texts = [frequent_text] * 40 + [
        apply_random_edits(rng, frequent_text, 2) for _ in range(20)
    ]
    texts += [
        f"{generate_text(rng, prefix_length)} {passage}\n{generate_text(rng, 20)}"
        for prefix_length in range(20)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(40)]
    tokenized_docs = [tuple(brute_force.words(text)) for text in texts]
    deduped_df = remove_repeated_passages(documents(spark, texts), window=7)
    actual = collect_results(
        deduped_df, "removed_spans", "text", "n_words", "n_removed"
    )
    for words, expected_spans, (removed_spans, text, *counts) in zip(
        tokenized_docs,
        brute_force.removed_spans(tokenized_docs, 7),
        actual,
        strict=True,
    ):
        expected_words = brute_force.remove_spans(words, expected_spans)
        assert (as_pairs(removed_spans), tuple(brute_force.words(text))) == (
            expected_spans,
            expected_words,
        )
        assert counts == [len(words), len(words) - len(expected_words)]


def test_preserves_whitespace_and_handles_edge_cases(spark):
    rows = [
        (None, "p a b c"),
        (None, "a b c q"),
        (0, "keep\nthis a\tb  c\nand\n\nthat "),
        (1, "A b c a\xa0b c"),
        (2, None),
        (3, ""),
        (4, "a b"),
        (5, "one row twice"),
        (5, "one row twice"),
        (5, "same id only"),
        (6, "la " * 300_000 + "end"),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]),
        window=3,
    )
    assert collect_results(
        deduped_df, "text", "n_words", "n_removed", order=["doc_id", "text"]
    ) == [
        ("p ", 4, 3),
        ("q", 4, 3),
        ("keep\nthis and\n\nthat ", 7, 3),
        ("A b c a\xa0b c", 5, 0),
        (None, 0, 0),
        ("", 0, 0),
        ("a b", 2, 0),
        ("", 3, 3),
        ("", 3, 3),
        ("same id only", 3, 0),
        ("end", 300_001, 300_000),
    ]
