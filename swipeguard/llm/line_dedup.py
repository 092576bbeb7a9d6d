"""Remove boilerplate: lines that occur on many distinct sites.

A line repeated across one site's pages may be content, whereas a line shared by many sites is typically
a cookie banner or a license notice. Distinct sites per line are estimated with a HyperLogLog sketch,
which has a bounded size and is merged before the shuffle, however common the line is. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.

Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are never
boilerplate. Null sites are not counted, and repeats within a site, including duplicate rows, count once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.llm.columns import WHITE_SPACE, alias_columns, text_key, with_text_edits
from swipeguard.llm.hot_keys import skew_join
from swipeguard.sources.folders import ScratchSpace

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_SIGMAS = 6


def _explode_line_hashes(
    docs: DataFrame, id_column: str, text_column: str, site_column: str
) -> DataFrame:
    texts = docs.select(
        *alias_columns(text_key(id_column, text_column)),
        F.when(F.isnotnull(site_column), F.xxhash64(site_column)).alias("site"),
        F.col(text_column).alias("text"),
    )
    lines = texts.select(
        "id",
        "variant",
        "site",
        F.posexplode(F.split("text", "\n")).alias("number", "content"),
    )
    content = F.btrim("content", F.lit(WHITE_SPACE))
    return lines.filter(content != "").select(
        "id", "variant", "site", "number", F.unhex(F.md5(content)).alias("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchSpace
) -> DataFrame:
    occurrences = lines.filter("site IS NOT NULL")
    margin = math.ceil(
        min_sites * SKETCH_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(
        estimate.alias("sites"), F.count("*").alias("uses")
    )
    candidates = scratch.table(estimates.filter(F.col("sites") >= min_sites - margin))
    is_above_margin = F.col("sites") > min_sites + margin
    borderline = skew_join(
        occurrences, candidates.filter(~is_above_margin), ["line"], "uses", "id"
    )
    exact_counts = (
        borderline.select("line", "uses", "site")
        .distinct()
        .groupBy("line", "uses")
        .count()
    )
    confirmed = exact_counts.filter(F.col("count") >= min_sites).drop("count")
    return scratch.table(
        candidates.filter(is_above_margin).drop("sites").unionByName(confirmed)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given positions from a text, in time linear in its length."""

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Binding the lines to a lambda argument splits the text once rather than once per line.
    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_kept_lines)[0]
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each text, preserving all rows.

    Adds ``removed_lines``, the zero-based numbers of the removed lines. Everything else is unchanged.
    Null texts stay null, and texts with only boilerplate become empty. IDs may be null or duplicated.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.table(
            _explode_line_hashes(docs, id_column, text_column, site_column)
        )
        boilerplate_hashes = _find_boilerplate_lines(
            lines, min_sites, sketch_bits, scratch
        )
        boilerplate = skew_join(
            lines, boilerplate_hashes, ["line"], "uses", "id", "left_semi"
        )
        removals = scratch.result(
            boilerplate.groupBy("id", "variant").agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )
    return with_text_edits(
        docs,
        id_column,
        text_column,
        removals,
        lambda edits: {
            text_column: _remove_lines(F.col(text_column), edits["numbers"]),
            "removed_lines": F.coalesce(edits["numbers"], F.array()),
        },
    )
