"""Jobs that analyse the graph of cards and their shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import graph
from swipeguard.operators.communities import detect_communities
from swipeguard.sources.datasets import read_input, read_transactions, read_verdicts


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used by multiple cards and count how many of those cards have confirmed fraud."""
    registry = read_input(spark, data_dir, "device_registry")
    return graph.shared_devices(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir), registry
    )


def card_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card to a ring: its connected component in the card-device graph."""
    return graph.find_card_rings(read_transactions(spark, data_dir))


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card, find the nearest card with confirmed fraud and the distance in shared-device hops."""
    transactions = read_transactions(spark, data_dir)
    distances = graph.shortest_hop_distances(
        transactions, graph.fraud_cards(transactions, read_verdicts(spark, data_dir))
    )
    return distances.withColumnRenamed("nearest", "nearest_fraud_card")


def fraud_proximity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and devices with personalised PageRank, seeded from cards with confirmed fraud."""
    transactions = read_transactions(spark, data_dir)
    return graph.personalised_pagerank(
        transactions, graph.fraud_cards(transactions, read_verdicts(spark, data_dir))
    )


def ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities within rings, such as households and fraud groups, after excluding public terminals."""
    return detect_communities(read_transactions(spark, data_dir))
