"""Deterministic random draws derived from a seed and a row id.

Unlike ``rand()``, they are reproducible regardless of partitioning, row order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RandomDraws:
    """Seeded random draws, namespaced by ``purpose``. Draws with different tags are independent."""

    seed: int
    purpose: str
    id_column: str = "event_id"

    def uniform(self, tag: str) -> Column:
        """Return a uniform random number in ``[0, 1)``."""
        hash_value = F.xxhash64(
            F.lit(f"{self.seed}:{self.purpose}:{tag}"), self.id_column
        )
        return F.shiftrightunsigned(hash_value, 11) / float(2**53)

    def chance(self, tag: str, probability: float) -> Column:
        return self.uniform(tag) < probability

    def index(self, tag: str, size: Column | int) -> Column:
        """Return a random integer in ``[0, size)``."""
        return F.floor(self.uniform(tag) * size)

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        return F.get(F.lit(list(options)), self.index(tag, len(options)).cast("int"))

    def amount(self, tag: str, min_dollars: int, max_dollars: int) -> Column:
        """Return a random dollar amount, with cent precision, between the inclusive bounds."""
        return (
            self.index(tag, (max_dollars - min_dollars) * 100 + 1) + min_dollars * 100
        ) / 100.0
