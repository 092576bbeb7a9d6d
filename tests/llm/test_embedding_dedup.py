from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipeguard.llm import embedding_dedup
from swipeguard.llm.embedding_dedup import ForestConfig, mark_similar_vectors
from tests.llm import brute_force
from tests.llm.corpora import collect_results, with_clashing_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def run_embedding_dedup(spark, rows, **options):
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=SCHEMA)
    ).repartition(3)
    result_df = mark_similar_vectors(with_clashing_columns(df), **options)
    return collect_results(
        result_df, "n_links", "component_id", "kept", order=["vec_id"]
    )


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray | float
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to ``unit_vectors``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    vectors = rng.standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_are_counted_once_across_trees_spills_tiles_cliques_and_duplicates(spark):
    rng = np.random.default_rng(11)
    unit_vectors = random_unit_vectors(rng, 300)
    cluster = rotate_vectors(
        rng,
        unit_vectors[[0] * 500],
        np.repeat([0.97, 0.99, 0.999], [250, 100, 150])[:, None],
    )
    vectors = np.vstack(
        (
            unit_vectors,
            7 * rotate_vectors(rng, unit_vectors, rng.uniform(0.9, 0.96, (300, 1))),
            cluster,
            cluster[[0] * 90],
        )
    )
    rows = [
        (vec_id, vector, int(vec_id % 50 == 1))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    edges = brute_force.cosine_links(rows, 0.93)
    degrees = Counter(node for edge in edges for node in edge)
    labels = brute_force.components(range(len(rows)), edges)
    actual = run_embedding_dedup(
        spark, rows, forest=ForestConfig(leaf_size=40, recall=1 - 1e-8)
    )
    assert actual == [
        (degrees[vec_id], labels[vec_id], labels[vec_id] == vec_id)
        for vec_id in range(len(rows))
    ]


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_compare = embedding_dedup._compare_in_tiles
    tile_row_counts = []

    def compare_spy(tiles, threshold):
        tile_row_counts.extend(
            tiles.selectExpr("count(*)", "count(DISTINCT id, leaf)").first()
        )
        return original_compare(tiles, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare_in_tiles", compare_spy)
    rng = np.random.default_rng(12)
    cluster = rotate_vectors(rng, random_unit_vectors(rng, 1)[[0] * 3000], 0.999)
    actual = run_embedding_dedup(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())],
        forest=ForestConfig(leaf_size=50),
    )
    assert actual == [(2999, 0, vec_id == 0) for vec_id in range(3000)]
    assert tile_row_counts[0] == tile_row_counts[1]


@pytest.mark.parametrize("depth", [3, 10, 20])
def test_pairs_at_threshold_reach_target_recall_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    forest = ForestConfig(recall=0.95)
    unit_vectors = random_unit_vectors(rng, 2000)
    num_trees = forest.trees(depth, forest.parting_chance(0.93))
    original_leaves, rotated_leaves = (
        set(zip(*forest.descend(vectors, depth, num_trees)))
        for vectors in (unit_vectors, rotate_vectors(rng, unit_vectors, 0.93))
    )
    assert len({row for row, _ in original_leaves & rotated_leaves}) / 2000 >= 0.93
    assert len(original_leaves) / (2000 * num_trees) == pytest.approx(
        (1 + forest.spill) ** depth, rel=0.15
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (None, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [1e300, 1e299], 1),
    ]
    rows += [
        (2, [1.0, 0.0], 2),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 6)
    ]
    expected = [(0, None, True), (2, 0, True), (2, 0, True), (2, 0, False)]
    assert run_embedding_dedup(spark, rows) == expected + [
        (0, vec_id, True) for vec_id in range(2, 18)
    ]


def test_labels_can_be_ignored(spark):
    rows = [(5, [1.0, 0.1], 1), (9, [1.0, 0.0], None)]
    assert run_embedding_dedup(spark, rows, label_column=None) == [
        (1, 5, True),
        (1, 5, False),
    ]
