"""Mix sources to target weights using hash-based sampling, without sorting documents.

If a source's target is 2.4 times its size, all its documents are included twice, and those whose hash
is below a threshold are included a third time. The threshold comes from a histogram of tokens by hash
bucket: buckets below the one that exhausts the budget are included in full, and only that boundary
bucket is refined with finer buckets. The hash is independent of the budget, so mixtures are nested:
a smaller mixture is a subset of every larger one with the same weights and seed.

Per-source data stays in DataFrames, so millions of sources are supported. Null is a regular source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.llm.columns import unique_column_name, with_lookup_columns
from swipeguard.llm.hot_keys import salt_hot_keys
from swipeguard.operators.sequences import Sequences, count
from swipeguard.sources.folders import ScratchSpace

MAX_EPOCHS = 3
DRAW_BITS = 60
BUCKET_BITS = 10

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign the given weight to each source; unlisted sources are excluded from the mixture."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = Sequences.of(
            sources.withColumn("is_null", F.isnull("source")), [], ["is_null", "source"]
        )
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            (F.col("rank") % len(cycle)).cast("int"),
        )
        return ordered.before(rank=count()).rows.select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def _with_token_targets(
    sources: DataFrame, total: float | None, max_epochs: float
) -> DataFrame:
    """Allocate ``total`` tokens by weight, redistributing any excess over a source's epoch cap by weight."""
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        at_cap = cap <= F.col("weight") * tokens_per_weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(at_cap, cap)), F.sum(F.when(~at_cap, F.col("weight")))
        ).first()
        next_tokens_per_weight = (
            (total - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _sampling_thresholds(
    draws: DataFrame, budgets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find each source's hash ``threshold`` such that the total size below it is closest to its ``budget``."""
    join_keys = {"source": F.col("source")}
    preceding_buckets = (
        Window.partitionBy("source")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        draws = draws.withColumn("bucket", F.shiftright("draw", shift))
        histogram = draws.groupBy("source", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        histogram = histogram.withColumn(
            "before", F.coalesce(F.sum("size").over(preceding_buckets), F.lit(0))
        )
        remaining_budgets = with_lookup_columns(
            histogram,
            join_keys,
            budgets,
            lambda lookup: {"budget": lookup["budget"] - F.col("before")},
        )
        budgets = scratch.table(
            remaining_budgets.filter("0 <= budget AND budget < size")
        )
        if budgets.filter("lowest < highest").isEmpty():
            break
        in_boundary = F.expr(
            "draws.source <=> boundary.source AND draws.bucket = boundary.bucket"
        )
        draws = scratch.table(
            draws.alias("draws").join(
                budgets.alias("boundary"), in_boundary, "left_semi"
            )
        )
    return budgets.selectExpr("source", "lowest + int(2 * budget > size) AS threshold")


def _draw(id_column: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 64 - DRAW_BITS)


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


class DataMixture:
    """A weighted sample of documents with a budget of ``total`` tokens, by default the corpus size.

    ``size`` is a document's token count; null and negative sizes count as 0. Each source is capped at
    ``max_epochs`` times its size, so the mixture is smaller than ``total`` if all sources hit the cap.
    Documents are never split, and each source deviates from its target by at most half a document.
    Rows with the same ID, including null, are sampled together and count as one document for that
    bound. Sources without tokens contribute nothing. The result depends on ``seed``, but not on row
    order or partitioning.

    ``sources`` has one row per ``source`` with its ``rows``, ``source_size``, ``weight``, ``target``,
    number of full ``epochs`` and the hash ``threshold`` for the final partial epoch.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        weights: Weights,
        total: float | None = None,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> None:
        self._docs = docs
        self._size = _non_negative_size(size)
        self._draw = _draw(id_column, seed)
        self._source = F.col(source_column)
        with ScratchSpace(docs.sparkSession, "mixing") as scratch:
            draws = scratch.table(
                docs.select(
                    self._source.alias("source"),
                    self._size.alias("size"),
                    self._draw.alias("draw"),
                )
            )
            source_sizes = draws.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("rows")
            )
            sources = _with_token_targets(
                scratch.table(weights(scratch.table(source_sizes))), total, max_epochs
            )
            sources = sources.withColumn(
                "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            budgets = sources.selectExpr(
                "source", "target - epochs * source_size AS budget"
            )
            self.sources = scratch.result(
                with_lookup_columns(
                    sources,
                    {"source": F.col("source")},
                    _sampling_thresholds(draws, budgets.filter("budget > 0"), scratch),
                    lambda lookup: {
                        "threshold": F.coalesce(lookup["threshold"], F.lit(0))
                    },
                )
            )
        self._by_source = salt_hot_keys(
            {"source": self._source}, self.sources, "rows", id_column
        )

    def _copies(self, source: Column) -> Column:
        return (source["epochs"] + (self._draw < source["threshold"]).cast("int")).cast(
            "int"
        )

    def allocation(self) -> DataFrame:
        """Return each row once, with ``size``, ``source_size``, ``target``, ``copies`` and tokens ``taken``."""
        rows = with_lookup_columns(
            self._docs,
            *self._by_source,
            lambda source: {
                "size": self._size,
                "source_size": source["source_size"],
                "target": source["target"],
                "copies": self._copies(source),
            },
        )
        return rows.withColumn("taken", F.col("size") * F.col("copies"))

    def documents(self) -> DataFrame:
        """Return the sampled documents, with one unchanged row per copy."""
        copies_column = unique_column_name(self._docs, "copies")
        rows = with_lookup_columns(
            self._docs,
            *self._by_source,
            lambda source: {copies_column: self._copies(source)},
        )
        return rows.withColumn(
            copies_column, F.explode(F.array_repeat(F.lit(True), F.col(copies_column)))
        ).drop(copies_column)
