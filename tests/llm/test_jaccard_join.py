from __future__ import annotations

import random
from fractions import Fraction

import pytest

from swipeguard.llm import jaccard_join
from swipeguard.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_cluster_with_transitive_duplicate,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)


def varied_texts() -> list[str | None]:
    """Generate clusters spanning the similarity threshold, a chain of edits, templated texts and very short texts."""
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "É", "é"]
    for length in (12, 40, 90, 400):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + length // 20))
            + " x" * (n % 3)
            for n in range(25)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    template = generate_text(rng, 60)
    texts += [f"{template} {generate_text(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "threshold", "counters"), [(3, "0.9", 2**16), (5, "0.8", 1)]
)
def test_components_match_brute_force_regardless_of_shingle_order(
    spark, monkeypatch, words, threshold, counters
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_TASK", 8)
    texts = varied_texts()
    shingle_sets = {
        doc_id: brute_force.shingles(text, words) for doc_id, text in enumerate(texts)
    }
    labels = brute_force.components(
        shingle_sets, brute_force.jaccard_links(shingle_sets, Fraction(threshold))
    )
    result_df = near_duplicate_components(
        documents(spark, texts), words, float(threshold), counters=counters
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    "ids", [range(22), [*range(1, 22), 0]], ids=["highest id", "lowest id"]
)
def test_long_transitive_duplicate_joins_cluster_through_single_edge(spark, ids):
    """The edge requires four prefix shingles: three regular ones and one hot (high-frequency) one."""
    texts = dict(
        zip(ids, make_cluster_with_transitive_duplicate(1002, range(950, 1002)))
    )
    shingle_sets = {
        doc_id: brute_force.shingles(text, 3) for doc_id, text in sorted(texts.items())
    }
    edges = brute_force.jaccard_links(shingle_sets, Fraction("0.9"))
    assert [similarity for pair, similarity in edges.items() if ids[-1] in pair] == [
        948 / 1052
    ]
    labels = brute_force.components(shingle_sets, edges)
    result_df = near_duplicate_components(
        documents(spark, [texts[doc_id] for doc_id in shingle_sets]), 3, 0.9
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, 1000, labels[doc_id]) for doc_id in shingle_sets
    ]


def test_similar_pairs_returns_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [" ".join(words[:length]) for length in (11, 12)] + varied_texts()
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in enumerate(texts)
        if (shingles := brute_force.shingles(text, 3))
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    edges_df, members_df = similar_pairs(
        documents(spark, texts), 3, 0.9, counters=2**12
    )
    expected = brute_force.jaccard_links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()},
        Fraction("0.9"),
    )
    assert expected[0, 1] == 0.9
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert dict(members_df.collect()) == {
        doc_id: canonical_ids[shingles] for doc_id, shingles in shingle_sets.items()
    }


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard_join._PrefixJoin.verified
    pair_counts = []

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", verify_spy)
    rng = random.Random(9)
    original = generate_text(rng, 200)
    result_df = near_duplicate_components(
        documents(spark, [apply_random_edits(rng, original, 1) for _ in range(900)])
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) < 5 * 900


def test_keeps_one_row_per_component_and_handles_edge_cases(spark):
    rng = random.Random(10)
    long_text = generate_text(rng, 150_000)
    rows = [
        (None, "copy"),
        (1, "copy"),
        (1, "copy"),
        (2, "Copy"),
        (2, "same id"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, long_text),
        (7, apply_random_edits(rng, long_text, 50)),
        (8, long_text[: len(long_text) // 2]),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    assert collect_results(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]
