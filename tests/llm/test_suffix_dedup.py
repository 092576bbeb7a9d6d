from __future__ import annotations

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipeguard.llm.suffix_dedup import (
    SUFFIX_ARRAY_BYTES,
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    as_pairs,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=12).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_lcp_and_lpf_arrays_match_definitions(segments):
    positions, lcp, stride = build_suffix_array(segments, 3)
    suffixes = {
        pos: segments[pos // stride][pos % stride :] for pos in positions.tolist()
    }
    ordered_suffixes = list(suffixes.values())
    assert len(ordered_suffixes) == sum(len(segment) - 2 for segment in segments)
    assert ordered_suffixes == sorted(
        ordered_suffixes, key=lambda suffix: suffix.rstrip(b"\0")
    )
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *ordered_suffixes], ordered_suffixes)
    ]

    duplicate_positions, source_positions = longest_previous_factors(positions, lcp, 3)
    matches = [
        (i, j)
        for i in suffixes
        for j in suffixes
        if i < j and suffixes[i][:3] == suffixes[j][:3]
    ]
    assert set(duplicate_positions) == {j for _, j in matches}
    assert {*duplicate_positions, *source_positions} == {
        pos for match in matches for pos in match
    }


@pytest.mark.parametrize(
    ("min_length", "keep_first", "array_bytes"),
    [
        (12, True, SUFFIX_ARRAY_BYTES),
        (12, False, SUFFIX_ARRAY_BYTES),
        (13, True, 600),
        (13, False, 600),
        (1, True, SUFFIX_ARRAY_BYTES),
    ],
)
def test_spans_match_brute_force_with_skewed_anchors(
    spark, min_length, keep_first, array_bytes
):
    rng = random.Random(min_length)
    frequent_text = generate_text(rng, 15, "zh")
    passage = generate_text(rng, 3)
    texts = (
        [frequent_text] * 30
        + [apply_random_edits(rng, frequent_text, 1) for _ in range(10)]
        + ["a" * 13, "xyz" * 30, "\0" * 20, passage[:9]]
    )
    texts += [
        f"{generate_text(rng, 2, 'gr')}{passage}{generate_text(rng, 2, 'gr')}"
        for _ in range(30)
    ]
    texts += ["".join(rng.choices("01", k=rng.randrange(60))) for _ in range(40)]
    rng.shuffle(texts)
    deduped_df = remove_repeated_bytes(
        documents(spark, texts), min_length, keep_first, array_bytes=array_bytes
    )
    actual = collect_results(
        deduped_df, "removed_spans", "kept_bytes", "n_bytes", "n_removed"
    )
    encoded = [text.encode() for text in texts]
    expected = brute_force.removed_spans(encoded, min_length, keep_first)
    for data, expected_spans, (removed_spans, *rest) in zip(
        encoded, expected, actual, strict=True
    ):
        expected_bytes = brute_force.remove_spans(data, expected_spans)
        assert (as_pairs(removed_spans), *rest) == (
            expected_spans,
            expected_bytes,
            len(data),
            len(data) - len(expected_bytes),
        )


def test_keeps_first_occurrence_and_handles_edge_cases(spark):
    long_text = random.Random(7).randbytes(500_000).hex()
    rows = [
        (None, "a text without an id"),
        (0, "the first of two copies: é"),
        (1, "the first of two copies: è"),
        (2, None),
        (3, ""),
        (4, "one row that comes twice"),
        (4, "one row that comes twice"),
        (5, f"{long_text}-{long_text[:40]}"),
    ]
    deduped_df = remove_repeated_bytes(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]),
        min_length=20,
    )
    expected = [(text, 0) for _, text in rows]
    expected[2], expected[-1] = ("�", 26), (f"{long_text}-", 40)
    assert collect_results(deduped_df, "text", "n_removed") == expected
