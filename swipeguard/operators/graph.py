"""Algorithms on the bipartite graph of cards and the devices they were used on.

Card-to-card pairs are never enumerated: traversals go from cards to devices and back, so the cost of
a public terminal is linear in its links. Loops materialize their state in the shared folder to
truncate lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.operators.evaluation import events_with_verdicts
from swipeguard.operators.events import union_all
from swipeguard.operators.skew import Salt, salted_join
from swipeguard.session import cached, get_shuffle_partitions
from swipeguard.sources.folders import materialize, new_work_folder_path
from swipeguard.sources.tables import Table

LINK_COLUMNS = ("card_id", "device_id")
VALID_LINK_SQL = "card_id IS NOT NULL AND device_id != ''"
MIN_LINKS_PER_TASK = 10_000


class GraphTraversal(NamedTuple):
    """Functions that join the links to a DataFrame with one row per card or per device."""

    from_cards: Callable[[DataFrame], DataFrame]
    from_devices: Callable[[DataFrame], DataFrame]


@contextmanager
def walking(links: DataFrame) -> Iterator[GraphTraversal]:
    """Cache the links, salted and partitioned for both join directions, so iterations shuffle only nodes."""
    num_partitions = min(
        links.count() // MIN_LINKS_PER_TASK + 2,
        get_shuffle_partitions(links.sparkSession),
    )

    @contextmanager
    def prepare_join(node_column: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
        salt = Salt.measure(links, [node_column], LINK_COLUMNS)
        join_keys = [node_column, *salt.columns]
        partitioned_links = (
            salt.spread(links)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        )
        with cached(partitioned_links, keep_partitioning=True):
            yield lambda nodes: partitioned_links.join(
                salt.repeat(nodes), join_keys
            ).drop(*salt.columns)

    with prepare_join("card_id") as from_cards, prepare_join(
        "device_id"
    ) as from_devices:
        yield GraphTraversal(from_cards, from_devices)


def distinct_cards(transactions: DataFrame) -> DataFrame:
    return transactions.filter("card_id IS NOT NULL").select("card_id").distinct()


def card_device_links(transactions: DataFrame) -> DataFrame:
    return transactions.filter(VALID_LINK_SQL).select(*LINK_COLUMNS).distinct()


def fraud_cards(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the cards with at least one transaction confirmed as fraud."""
    return distinct_cards(
        events_with_verdicts(transactions, verdicts.filter("is_fraud"))
    )


def shared_devices(
    transactions: DataFrame, verdicts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return devices used by two or more cards, with the number of those cards that had fraud on any device."""
    device_events = transactions.filter(VALID_LINK_SQL).select(
        "event_id", *LINK_COLUMNS, "transaction_timestamp"
    )
    links = (
        device_events.distinct()
        .groupBy(*LINK_COLUMNS)
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("min(transaction_timestamp) AS first_seen"),
            F.expr("max(transaction_timestamp) AS last_seen"),
        )
    )
    defrauded_cards = fraud_cards(transactions, verdicts).withColumn(
        "defrauded", F.lit(True)
    )
    devices = (
        Salt.measure(device_events, ["card_id"], LINK_COLUMNS)
        .join(links, defrauded_cards, "left")
        .groupBy("device_id")
        .agg(
            F.expr("count(*) AS card_count"),
            F.expr("count(defrauded) AS fraud_cards"),
            F.expr("sum(uses) AS transaction_count"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    registered_devices = registry.selectExpr("device_id", "true AS registered")
    return (
        devices.filter("card_count >= 2")
        .join(registered_devices, "device_id", "left")
        .fillna({"registered": False})
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the undirected edge list ``(node, other)``.

    Uses randomized contraction: each iteration ranks the nodes randomly and merges every node into
    the lowest-ranked node within two hops. The graph shrinks by a constant factor per iteration
    regardless of topology, so even a long chain takes a logarithmic number of iterations (based on
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """

    def select_representatives(candidates: DataFrame, seed: int) -> DataFrame:
        rank_exprs = (
            f"struct(xxhash64({seed}, {name}) AS rank, {name} AS label)"
            for name in ("own", "offer")
        )
        return candidates.groupBy("node").agg(
            F.expr(f"min(least({', '.join(rank_exprs)})).label AS component")
        )

    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    edges = materialize(symmetric_edges, "edges")
    mappings = []
    while not (mappings and edges.isEmpty()):
        salt, seed = Salt.measure(edges, ["node"], ["node", "other"]), len(mappings)
        one_hop_labels = select_representatives(
            edges.selectExpr("node", "node AS own", "other AS offer"), seed
        )
        two_hop_candidates = salt.join(edges, one_hop_labels).selectExpr(
            "other AS node", "other AS own", "component AS offer"
        )
        mappings.append(
            materialize(select_representatives(two_hop_candidates, seed), "merges")
        )
        reversed_edges = salt.join(edges, mappings[-1]).selectExpr(
            "other AS node", "node AS other", "component AS far_end"
        )
        contracted_edges = salt.join(reversed_edges, mappings[-1]).selectExpr(
            "component AS node", "far_end AS other"
        )
        edges = materialize(
            contracted_edges.filter("node != other").distinct(), "edges"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = salted_join(
            mapping, parent_labels, ["component"], ["node"], "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels


def find_card_rings(transactions: DataFrame) -> DataFrame:
    """Return each card's ring: its connected component of cards and devices, identified by the minimum card ID."""
    links = materialize(card_device_links(transactions), "links")
    # Linking each card on a device to the device's minimum card ID connects them with one edge per card.
    anchors = links.groupBy("device_id").agg(F.min("card_id").alias("anchor"))
    anchor_edges = salted_join(links, anchors, ["device_id"], LINK_COLUMNS).filter(
        "card_id != anchor"
    )
    components = connected_components(
        anchor_edges.selectExpr("card_id AS node", "anchor AS other")
    )

    device_counts = anchors.groupBy(F.col("anchor").alias("card_id")).agg(
        F.expr("count(*) AS devices")
    )
    cards = (
        distinct_cards(transactions)
        .join(device_counts, "card_id", "left")
        .join(components.withColumnRenamed("node", "card_id"), "card_id", "left")
        .selectExpr(
            "card_id",
            "coalesce(component, card_id) AS component",
            "coalesce(devices, 0) AS devices",
        )
    )
    cards = materialize(cards, "ring-cards")
    ring_sizes = cards.groupBy("component").agg(
        F.expr("min(card_id) AS ring_id"),
        F.expr("count(*) AS ring_cards"),
        F.expr("sum(devices) AS ring_devices"),
    )
    return salted_join(cards, ring_sizes, ["component"], ["card_id"]).drop(
        "component", "devices"
    )


def shortest_hop_distances(transactions: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each card's nearest card in ``sources`` and the distance to it in shared-device hops.

    Runs a breadth-first search with no depth limit. A level's neighbours are in the previous, same or
    next level, so the visited set only needs the last two levels.
    """
    spark = transactions.sparkSession
    levels = Table(
        spark,
        new_work_folder_path(spark, "hops"),
        "card_id STRING, hops INT, nearest STRING",
    )
    links = materialize(card_device_links(transactions), "links")
    shared_device_ids = (
        links.groupBy("device_id").count().filter("count > 1").select("device_id")
    )

    frontier = levels.read(
        levels.append(sources.selectExpr("card_id", "0 AS hops", "card_id AS nearest"))
    )
    visited, hops = frontier, 0
    with walking(
        materialize(
            salted_join(links, shared_device_ids, ["device_id"], LINK_COLUMNS),
            "shared-links",
        )
    ) as traversal:
        while not frontier.isEmpty():
            hops += 1
            devices = (
                traversal.from_cards(frontier)
                .groupBy("device_id")
                .agg(F.min("nearest").alias("nearest"))
            )
            cards = (
                traversal.from_devices(devices)
                .groupBy("card_id")
                .agg(F.min("nearest").alias("nearest"))
            )
            visited_flags = visited.selectExpr("card_id", "true AS seen")
            unvisited = (
                cards.join(visited_flags, "card_id", "left")
                .filter("seen IS NULL")
                .withColumn("hops", F.lit(hops))
            )
            next_frontier = levels.read(levels.append(unvisited))
            frontier, visited = next_frontier, frontier.union(next_frontier)
    return distinct_cards(transactions).join(
        levels.read().drop("load"), "card_id", "left"
    )


def personalised_pagerank(
    transactions: DataFrame, sources: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank from the cards in ``sources`` for an even number of steps.

    The graph is bipartite, so each node stores its scores for two consecutive steps, ``even`` and
    ``odd``, and one card-device-card iteration advances both by two steps.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    salt = Salt.measure(transactions.filter(VALID_LINK_SQL), ["card_id"], LINK_COLUMNS)
    seeded_links = salt.join(
        card_device_links(transactions),
        sources.selectExpr("card_id", "1D AS start"),
        "left",
    )
    links = materialize(seeded_links.fillna({"start": 0.0}), "links")

    def compute_contributions(nodes: DataFrame, node_column: str) -> DataFrame:
        return nodes.selectExpr(
            node_column, "even / links AS even", "odd / links AS odd"
        )

    def aggregate_ranks(
        edges: DataFrame, node_column: str, restart_sql: str
    ) -> DataFrame:
        return edges.groupBy(node_column).agg(
            F.expr("count(*) AS links"),
            F.expr(f"{restart_sql} + {damping}D * sum(odd) AS even"),
            F.expr(f"{restart_sql} + {damping}D * sum(even) AS odd"),
        )

    card_restart_sql = f"(1 - {damping}D) * max(start)"
    cards = links.groupBy("card_id").agg(
        F.expr("count(*) AS links"),
        F.expr("max(start) AS even"),
        F.expr(f"{card_restart_sql} AS odd"),
    )
    with walking(links) as traversal:
        for step in range(2, steps + 1, 2):
            devices = aggregate_ranks(
                traversal.from_cards(compute_contributions(cards, "card_id")),
                "device_id",
                "0",
            )
            if step == steps:
                devices = materialize(devices, "suspicion")
            cards = aggregate_ranks(
                traversal.from_devices(compute_contributions(devices, "device_id")),
                "card_id",
                card_restart_sql,
            )
            if step == steps or step % 4 == 0:
                cards = materialize(cards, "suspicion")
    return union_all(
        nodes.selectExpr(
            f"'{node_type}' AS node_type",
            f"{node_type}_id AS node_id",
            "links",
            "even AS suspicion",
        )
        for node_type, nodes in (("card", cards), ("device", devices))
    )
