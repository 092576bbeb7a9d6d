"""Connected components of a graph of integer ids, each labelled by its smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.hashing import run_starts
from swipeguard.llm.tasks import chunks
from swipeguard.sources.folders import ScratchSpace

LINKS_AT_ONCE = 2**19


def union_find_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the nodes ``0 .. count - 1`` and return the smallest node in each node's component."""
    parent = np.arange(count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, LINKS_AT_ONCE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_find_roots(len(nodes), *np.split(node_indices, 2))]
        order = np.argsort(roots, kind="stable")
        starts = run_starts(roots[order])
        members = pa.ListArray.from_arrays(np.append(starts, len(nodes)), nodes[order])
        yield pa.record_batch({"root": roots[order][starts], "members": members})


def find_connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(id, component)`` for every id in ``edges_df``, which must have two non-null id columns.

    Each iteration merges the edges within a task into stars, then attaches every star to the smallest
    root assigned to its own root in any task. These are the small-star and large-star steps of Kiveris et
    al., "Connected components in MapReduce and beyond" (2014), so even a chain converges in few iterations.
    When a node has two roots, the larger is linked to the smaller, so every iteration makes progress.
    A high-degree node's edges are never collected in one place: it has one row per task that saw it.
    """
    edges_df = edges_df.toDF("id", "other")
    while True:
        stars_df = scratch.table(
            edges_df.mapInArrow(_build_star_edges, "root BIGINT, members ARRAY<BIGINT>")
        )
        labels_df = scratch.table(
            stars_df.select("root", F.explode("members").alias("id"))
            .groupBy("id")
            .agg(F.min("root").alias("component"), F.max("root").alias("rival"))
        )
        if labels_df.filter("component != rival").isEmpty():
            return labels_df.drop("rival")
        relabelled_df = stars_df.join(
            labels_df.selectExpr("id AS root", "component"), "root"
        )
        root_edges_df = (
            labels_df.filter("component != rival")
            .groupBy("rival")
            .agg(F.min("component"))
        )
        edges_df = relabelled_df.selectExpr(
            "explode(members) AS id", "component AS other"
        ).union(root_edges_df)
        edges_df = edges_df.repartition("id").sortWithinPartitions("id")
