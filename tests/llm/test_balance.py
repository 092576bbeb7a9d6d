"""Test that shuffles stay balanced when one text, passage or source dominates, without Spark's skew mitigation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from swipeguard.llm.exact_dedup import mark_exact_duplicates
from swipeguard.llm.jaccard_join import near_duplicate_components
from swipeguard.llm.line_dedup import remove_boilerplate_lines
from swipeguard.llm.suffix_dedup import remove_repeated_bytes
from swipeguard.session import settings
from tests.event_log import measure_execution
from tests.llm import brute_force
from tests.llm.corpora import as_pairs, make_document_table, generate_text

NUM_ROWS = 3000
NO_SKEW_MITIGATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def balanced(spark, tmp_path):
    """Provide a function that runs an operator, checks for shuffle skew and returns one column sorted by ``doc_id``."""

    def run(operator, rows, column):
        docs = spark.createDataFrame(make_document_table(rows))
        results = []
        with settings(spark, NO_SKEW_MITIGATION_SETTINGS):
            metrics = measure_execution(
                spark,
                tmp_path / "log",
                lambda: results.append(operator(docs).toArrow()),
            )
        assert 0 < metrics.largest_share < 0.4
        return results[0].sort_by("doc_id")[column].to_pylist()

    return run


def components_of_words(docs):
    return near_duplicate_components(docs, words=1, threshold=0.8, counters=2**16)


def test_jaccard_join_is_balanced_with_many_duplicates(balanced):
    assert balanced(
        components_of_words, ["the same text"] * NUM_ROWS + ["another"], "component_id"
    ) == [0] * NUM_ROWS + [NUM_ROWS]


def test_jaccard_join_is_balanced_with_hot_prefix_token(balanced):
    texts = [f"a b c d e f g h own{i}" for i in range(NUM_ROWS)]
    assert balanced(components_of_words, texts, "component_id") == [0] * NUM_ROWS


def test_jaccard_join_is_balanced_with_large_cluster_and_texts_just_below_threshold(
    balanced,
):
    """With a single counter, shingles are ordered by hash, so most of these texts share the same prefix."""
    common_words = [f"w{i}" for i in range(41)]
    texts = [" ".join([*common_words, f"own{i}"]) for i in range(NUM_ROWS)]
    texts += [
        " ".join([*common_words[:i], *common_words[i + 1 :], f"odd{i}"])
        for i in range(2)
    ]
    actual = balanced(
        lambda docs: near_duplicate_components(docs, 1, 0.95, counters=1),
        texts,
        "component_id",
    )
    assert Counter(actual) == {0: NUM_ROWS, NUM_ROWS: 1, NUM_ROWS + 1: 1}


def test_suffix_dedup_is_balanced_with_passage_repeated_in_many_contexts(balanced):
    rng = random.Random(1)
    texts = [
        f"{rng.randbytes(3).hex()}{chr(0) * 12}{rng.randbytes(3).hex()}"
        for _ in range(NUM_ROWS)
    ] * 2
    actual = balanced(
        lambda docs: remove_repeated_bytes(docs, 24, array_bytes=2**14),
        texts,
        "removed_spans",
    )
    assert list(map(as_pairs, actual)) == brute_force.removed_spans(
        [text.encode() for text in texts], 24, True
    )


def test_exact_dedup_is_balanced_with_many_duplicates(balanced):
    assert balanced(
        mark_exact_duplicates, ["the same text"] * NUM_ROWS + ["another"], "keep_id"
    ) == [0] * NUM_ROWS + [NUM_ROWS]


def test_line_dedup_is_balanced_with_same_line_in_every_document(balanced):
    rng = random.Random(2)
    texts = [generate_text(rng, 6) for _ in range(NUM_ROWS)]
    rows = [
        {"text": f"{text}\nShare this", "source": f"site-{i % 10}"}
        for i, text in enumerate(texts)
    ]
    assert balanced(remove_boilerplate_lines, rows, "text") == texts
