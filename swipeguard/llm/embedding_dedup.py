"""Near-duplicate detection for embeddings, using a forest of random-projection trees.

Each tree node splits its vectors with a random hyperplane; vectors close to the hyperplane spill into
both children. Tree depth scales with the number of vectors in a label, and the number of trees is chosen
so that a pair exactly at the threshold shares a leaf with probability ``recall``. Recall is higher for
more similar pairs. Within a leaf, cosine similarity is computed in double precision, so there are no
false positives.

Pairs are never materialized as rows: a pair is counted only in the first leaf it shares, so each leaf
returns just a link count and a union-find root per vector. Exact duplicates are collapsed into one vector
with a count. A leaf that remains oversized after splitting is compared in tiles across many tasks. Its
vectors within half the threshold angle of a pivot form a *clique*: they are guaranteed to link to each
other, so they are only compared with vectors outside the clique.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.values import is_finite
from swipeguard.llm.columns import alias_columns, with_lookup_columns
from swipeguard.llm.components import find_connected_components, union_find_roots
from swipeguard.llm.hashing import mix64
from swipeguard.llm.hot_keys import skew_join, salt_hot_keys
from swipeguard.sources.folders import ScratchSpace

THRESHOLD = 0.93
# Size of the random hyperplane pool. Each node selects one by hashing its position in the forest.
HYPERPLANES = 1024
VALUES_AT_ONCE = 2**18
ROUNDING = 1e-9

_SPACE = ("label", "dimensions")
_LEAF = (*_SPACE, "leaf")
_COPY_KEY = ("hash", "second_hash")


@dataclass(frozen=True)
class ForestConfig:
    """Settings for assigning vectors to leaves. ``spill`` is the fraction of a node's vectors sent to both children."""

    leaf_size: int = 512
    spill: float = 0.1
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if self.leaf_size < 1 or not 0 <= self.spill < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "leaf_size must be positive, and spill and recall shares below 1"
            )

    @property
    def margin(self) -> float:
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def depth(self, num_vectors: Column) -> Column:
        levels = F.ceil(
            F.log(num_vectors / self.leaf_size) / math.log(2 / (1 + self.spill))
        )
        return F.greatest(levels, F.lit(0)).cast("int")

    def parting_chance(self, cosine: float) -> float:
        """Return the probability that a single split separates two vectors with the given cosine similarity.

        The half-sum and half-difference of their projections are independent normal variables. The
        vectors are separated if the half-difference exceeds the half-sum in magnitude by more than the margin.
        """
        if cosine >= 1:
            return 0.0
        half_sum, half_difference = (
            NormalDist(0, math.sqrt((1 + sign * cosine) / 2)) for sign in (1, -1)
        )
        return float(
            np.mean(
                [
                    2 * half_difference.cdf(-self.margin - abs(q))
                    for q in half_sum.quantiles(4096)
                ]
            )
        )

    def trees(self, depth: int, separation_prob: float) -> int:
        miss_prob = 1 - (1 - separation_prob) ** depth
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    def descend(
        self, unit_vectors: np.ndarray, depth: int, num_trees: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through every tree and return parallel arrays of row indices and leaf ids."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (HYPERPLANES, unit_vectors.shape[1])
        )
        rows, nodes = np.repeat(np.arange(len(unit_vectors)), num_trees), np.tile(
            np.arange(num_trees), len(unit_vectors)
        )
        for level in range(depth):
            plane_ids = mix64((nodes * 64 + level).astype(np.uint64)) % np.uint64(
                HYPERPLANES
            )
            batches = np.array_split(
                np.arange(len(rows)),
                len(rows) * unit_vectors.shape[1] // VALUES_AT_ONCE + 1,
            )
            projections = np.concatenate(
                [
                    np.einsum(
                        "ij,ij->i", unit_vectors[rows[idx]], planes[plane_ids[idx]]
                    )
                    for idx in batches
                ]
            )
            entries, sides = np.nonzero(
                np.column_stack(
                    (projections <= self.margin, projections > -self.margin)
                )
            )
            rows, nodes = rows[entries], 2 * nodes[entries] + sides
        return rows, nodes


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_leaves(
    vectors: DataFrame, forest: ForestConfig, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    separation_prob = forest.parting_chance(threshold)

    @F.arrow_udf("ARRAY<BIGINT>")
    def find_leaves(vector: pa.Array, depth: pa.Array) -> pa.Array:
        shapes = np.column_stack((pc.list_value_length(vector), depth))
        rows, leaves = [], []
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            levels = int(shape[1])
            assignments = forest.descend(
                _normalize_vectors(vector.take(indices)),
                levels,
                forest.trees(levels, separation_prob),
            )
            rows.append(indices[assignments[0]])
            leaves.append(assignments[1])
        rows = np.concatenate(rows)
        offsets = np.concatenate(([0], np.bincount(rows).cumsum()))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(leaves)[np.argsort(rows, kind="stable")]
        )

    with_counts = skew_join(
        vectors,
        scratch.table(vectors.groupBy(*_SPACE).count()),
        _SPACE,
        "count",
        "hash",
    )
    return with_counts.withColumn(
        "leaves", find_leaves("vector", forest.depth(F.col("count")))
    ).drop("count")


def _cosine_similarity(one: str, other: str) -> Column:
    """Return the cosine similarity of two array columns, or null or NaN if the sums overflow or underflow a double."""

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"

    return F.expr(
        f"try_divide({dot(one, other)}, sqrt({dot(one, one)}) * sqrt({dot(other, other)}))"
    )


def _with_cliques(
    vectors: DataFrame, threshold: float, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``clique``: the largest oversized leaf whose pivot is within half the threshold angle of the vector.

    Each leaf's pivot is a randomly chosen member.
    """
    exploded = vectors.withColumn("leaf", F.explode("leaves"))
    pivot_hash = F.min_by("hash", F.xxhash64("hash", "leaf")).alias("hash")
    oversized = (
        exploded.groupBy(*_LEAF)
        .agg(F.count("*").alias("count"), pivot_hash)
        .filter(F.col("count") > block_size)
    )
    oversized = scratch.table(oversized)
    if oversized.isEmpty():
        return vectors.withColumn("clique", F.lit(None).cast("long"))
    pivots = (
        oversized.join(vectors, [*_SPACE, "hash"])
        .groupBy(*_LEAF, "count")
        .agg(F.min("vector").alias("pivot"))
    )
    is_close = _cosine_similarity("vector", "pivot").between(
        math.sqrt((1 + threshold) / 2) + ROUNDING, 1 + ROUNDING
    )
    near_pivot = skew_join(
        exploded, scratch.table(pivots), _LEAF, "count", "hash"
    ).filter(is_close)
    cliques = near_pivot.groupBy(*_COPY_KEY).agg(
        F.max_by("leaf", F.struct("count", "leaf")).alias("clique")
    )
    return scratch.table(vectors.join(cliques, list(_COPY_KEY), "left"))


def _assign_tiles(
    vectors: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per vector, leaf and tile, where a tile is a block pair (``low``, ``high``) including its ``block``.

    A leaf's largest clique is assigned to the last blocks, which are not paired with each other.
    """
    exploded = vectors.withColumn("leaf", F.explode("leaves"))
    by_clique = exploded.groupBy(*_LEAF, "clique").agg(
        F.expr("count(*) AS count"), F.expr("count(clique) AS members")
    )
    sizes = by_clique.groupBy(*_LEAF).agg(
        F.expr("sum(count) AS count"),
        F.expr("max(members) AS members"),
        F.expr("max_by(clique, members) AS largest"),
    )
    return (
        skew_join(
            exploded,
            scratch.table(sizes.filter(F.col("count") > block_size)),
            _LEAF,
            "count",
            "hash",
            "left",
        )
        .selectExpr(
            *exploded.columns,
            f"greatest(ceil((count - members) / {block_size}), 1) AS loose",
            f"coalesce(ceil(members / {block_size}), 0) AS tight",
            "IF(clique = largest, loose + pmod(hash, tight), pmod(hash, loose)) AS block",
            "IF(clique = largest, loose, loose + tight) AS partners",
        )
        .withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .selectExpr(
            *exploded.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _intra_clique_links(vectors: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the links within each clique, which need no comparison, in the schema of ``_compare_in_tiles``."""
    members = vectors.filter("clique IS NOT NULL")
    clique_key = [*_SPACE, "clique"]
    sizes = scratch.table(
        members.groupBy(*clique_key).agg(
            F.min("id").alias("root"), F.sum("copies").alias("rows")
        )
    )
    joined = skew_join(members, sizes, clique_key, "rows", "hash")
    return joined.selectExpr(*_COPY_KEY, "id", "root", "rows - copies AS links")


def _shares_earlier_leaf(leaves: pa.ChunkedArray, leaf: int) -> np.ndarray:
    """Return a boolean matrix marking the vector pairs that share a leaf with an id lower than ``leaf``."""
    leaf_ids = np.asarray(pc.list_flatten(leaves))
    rows = np.repeat(np.arange(len(leaves)), np.asarray(pc.list_value_length(leaves)))[
        leaf_ids < leaf
    ]
    earlier_leaves, columns = np.unique(leaf_ids[leaf_ids < leaf], return_inverse=True)
    shares_leaf = np.zeros((len(leaves), len(leaves)), bool)
    step = VALUES_AT_ONCE // len(leaves) + 1
    for start in range(0, len(earlier_leaves), step):
        membership = np.zeros(
            (len(leaves), min(step, len(earlier_leaves) - start)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + step)
        membership[rows[in_batch], columns[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf


def _compare_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return a link count and a union-find ``root`` for each vector in each tile where it has links."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        leaf, low, high = (value.as_py() for value in key[-3:])
        unit_vectors = _normalize_vectors(tile["vector"])
        blocks = np.asarray(tile["block"])
        low_idx = np.flatnonzero(blocks == low)
        high_idx = np.flatnonzero(blocks == high)
        cliques = np.asarray(tile["clique"].fill_null(-1))
        is_candidate = (cliques[low_idx, None] != cliques[high_idx]) | (
            cliques[high_idx] < 0
        )
        is_similar = is_candidate & (
            unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold
        )
        left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        linked_idx, endpoints = np.unique(
            np.concatenate((low_idx[left], high_idx[right])), return_inverse=True
        )
        tile, (left, right) = tile.take(linked_idx), np.split(endpoints, 2)
        if len(linked_idx):
            is_new = ~_shares_earlier_leaf(tile["leaves"], leaf)[left, right]
            left, right = left[is_new], right[is_new]
        copies = np.asarray(tile["copies"])
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = tile["id"].take(union_find_roots(len(tile), left, right))
        result = tile.select([*_COPY_KEY, "id"]).append_column("root", roots)
        return result.append_column(
            "links", pa.array(link_counts.astype(np.int64))
        ).filter(pa.array(link_counts > 0))

    schema = "hash BIGINT, second_hash BIGINT, id BIGINT, root BIGINT, links BIGINT"
    return tiles.groupBy(*_LEAF, "low", "high").applyInArrow(compare_tile, schema)


def mark_similar_vectors(
    rows: DataFrame,
    threshold: float = THRESHOLD,
    forest: ForestConfig = ForestConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Flag near-duplicate embeddings by adding ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least
    ``threshold``. ``n_links`` counts a row's links, ``component_id`` is the smallest id in its connected
    component, and the row with that id is kept. Without ``label_column``, all rows are compared.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite element. Duplicate rows link to each other like any other
    identical vectors, and rows with the same id get the same component and ``kept`` flag.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    row_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_finite_nonzero = F.forall(vector, is_finite) & F.exists(vector, lambda x: x != 0)
    is_valid = row_id.isNotNull() & label.isNotNull() & is_finite_nonzero
    # Key invalid rows by their id, which matches nothing in the join and avoids skew on a single key.
    join_key = {
        name: F.when(is_valid, F.xxhash64(F.lit(seed), label, vector)).otherwise(row_id)
        for seed, name in enumerate(_COPY_KEY)
    }
    valid_rows = rows.filter(is_valid).select(
        *alias_columns({**join_key, "id": row_id, "label": label, "vector": vector})
    )

    with ScratchSpace(rows.sparkSession, "embedding-dedup") as scratch:
        vectors = scratch.table(
            valid_rows.groupBy(*_COPY_KEY, "label", "vector").agg(
                F.min("id").alias("id"),
                F.count("*").alias("copies"),
                F.size("vector").alias("dimensions"),
            )
        )
        indexed = scratch.table(_with_leaves(vectors, forest, threshold, scratch))
        indexed = _with_cliques(indexed, threshold, 2 * forest.leaf_size, scratch)
        tile_links = _compare_in_tiles(
            _assign_tiles(indexed, 2 * forest.leaf_size, scratch), threshold
        )
        links = scratch.table(
            tile_links.unionByName(_intra_clique_links(indexed, scratch))
        )
        duplicate_groups = vectors.filter("copies > 1").selectExpr(
            *_COPY_KEY, "id AS root", "copies - 1 AS links", "copies"
        )
        counts = (
            links.unionByName(duplicate_groups, allowMissingColumns=True)
            .groupBy(*_COPY_KEY)
            .agg(
                F.expr("sum(links) AS links"),
                F.expr("coalesce(max(copies), 1) AS copies"),
            )
        )
        duplicates = skew_join(valid_rows, duplicate_groups, _COPY_KEY, "copies", "id")
        labels = find_connected_components(
            links.select("id", "root").union(duplicates.select("id", "root")), scratch
        )
        counts, labels = scratch.result(counts), scratch.result(labels)

    def build_dedup_columns(lookup: Column) -> dict[str, Column]:
        component = F.coalesce(lookup["component"], row_id)
        return {"component_id": component, "kept": component.eqNullSafe(row_id)}

    salted_lookup = salt_hot_keys(join_key, counts, "copies", row_id)
    with_counts = with_lookup_columns(
        rows,
        *salted_lookup,
        lambda lookup: {"n_links": F.coalesce(lookup["links"], F.lit(0))},
    )
    return with_lookup_columns(with_counts, {"id": row_id}, labels, build_dedup_columns)
