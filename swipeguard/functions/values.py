"""Small general-purpose expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return true for a finite number, and false for null, NaN and positive or negative infinity."""
    return (F.abs(number) < float("inf")).eqNullSafe(True)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def join_with_commas(column_name: str) -> Column:
    """Convert an array column to a comma-separated string with the same name; null stays null."""
    return F.array_join(column_name, ",").alias(column_name)


def translate(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small constant mapping, returning null if the key is missing."""
    entries = [F.lit(text) for entry in mapping.items() for text in entry]
    return F.try_element_at(F.create_map(*entries), key)
