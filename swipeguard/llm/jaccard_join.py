"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are globally ordered by ascending frequency. Two sets can meet the threshold only if their
*prefixes*, the first few shingles of each, overlap. Documents with the same prefix and size form a
*group*. Group pairs are filtered first, and only those that pass are expanded into member pairs and
verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). The filters have no false
negatives. They bound the overlap using prefix positions and a parity bitmap of the full set. Large sets
saturate the bitmap, so they get a slightly longer prefix and must share correspondingly more prefix shingles.

A cluster of near duplicates has a quadratic number of links, but only a few are needed to connect it, so
connected components are built in two passes. The first verifies the groups sharing a frequent shingle
against a single representative. The second verifies all candidates that are still in different components.

A document's set contains its distinct n-grams of ``words`` words, after splitting on ASCII whitespace and
lowercasing A-Z. A shorter document has a single shingle covering all its words. A null or blank text has
an empty set and no links, and a row with a null id also has no links. Rows with the same id are treated as
one document with the links of all its texts. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from swipeguard.llm.columns import unique_column_name, apply_bloom_filter, text_bytes
from swipeguard.llm.components import find_connected_components
from swipeguard.llm.hashing import (
    HASH_BATCH_BYTES,
    RollingHash,
    hash_words,
    run_starts,
    mix64,
)
from swipeguard.llm.hot_keys import HotKeys, skew_join
from swipeguard.llm.tasks import chunks, map_rows
from swipeguard.operators.skew import Salt
from swipeguard.sources.folders import ScratchSpace

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Size of the broadcast frequency table that orders shingles. Must be a power of two; only affects performance.
COUNTERS = 2**22
# A shingle is frequent (the ``crowded`` column) if it appears in the prefix of more than this many sets.
CROWD = 8
POSTINGS_PER_TASK = 256

_COUNTERS_PER_ROW = 2**13
_BITMAP = ("bits0", "bits1", "bits2", "bits3")
_BITMAP_BITS = 64 * len(_BITMAP)
_EXTRA_SHINGLES = f"least(a.size, b.size) DIV {_BITMAP_BITS}"
_BITMAP_BOUNDS = tuple(
    f"bit_{op}({word}) AS {op}_{word}" for word in _BITMAP for op in ("and", "or")
)


class SimilarPairs(NamedTuple):
    """``links`` holds ``(id, other, jaccard)`` between distinct sets; ``members`` maps each id to its ``set_id``."""

    links: DataFrame
    members: DataFrame


class _Shingler:
    def __init__(self, words: int) -> None:
        self._words, self._rolling = words, RollingHash()

    def __call__(
        self, texts: Iterable[tuple[int, bytes]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's id and its distinct shingle hashes in ascending order."""
        for chunk in chunks(texts, HASH_BATCH_BYTES, lambda row: len(row[1])):
            word_hashes, offsets = hash_words([data.lower() for _, data in chunk])
            ngram_hashes = self._runs(word_hashes, self._words)
            for (text_id, _), (start, stop) in zip(chunk, pairwise(offsets.tolist())):
                if stop - start >= self._words:
                    shingles = np.sort(ngram_hashes[start : stop - self._words + 1])
                else:
                    shingles = self._runs(word_hashes[start:stop], max(stop - start, 1))
                yield text_id, shingles[run_starts(shingles)]

    def _runs(self, words: np.ndarray, width: int) -> np.ndarray:
        return mix64(self._rolling(words, width)).view(np.int64)


def _estimate_document_frequencies(
    texts: DataFrame, shingler: _Shingler, counters: int
) -> np.ndarray:
    """Count the documents that have at least one shingle in each hash bucket."""

    def count_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(counters, np.uint32)
        for _, shingles in shingler(rows):
            counts[shingles & (counters - 1)] += 1
        for start in range(0, counters, _COUNTERS_PER_ROW):
            if (block := counts[start : start + _COUNTERS_PER_ROW]).any():
                yield start, zstandard.compress(block.tobytes(), 1)

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start, blocks in groupby(rows, itemgetter(0)):
            totals = sum(
                np.frombuffer(zstandard.decompress(block), np.uint32).astype(np.int64)
                for _, block in blocks
            )
            yield start, np.minimum(totals, 2**32 - 1).astype(np.uint32).tobytes()

    schema = "start INT, counts BINARY"
    counts = np.zeros(counters, np.uint32)
    partial_counts = map_rows(texts, count_shingles, schema)
    totals = map_rows(
        partial_counts.repartition("start").sortWithinPartitions("start"),
        merge_counts,
        schema,
    )
    for start, block in totals.collect():
        counts[start : start + _COUNTERS_PER_ROW] = np.frombuffer(block, np.uint32)
    return counts


def _as_join_side(side: str, rows: DataFrame, *key: str) -> DataFrame:
    return rows.select(*key, F.struct("*").alias(side))


class _PrefixJoin:
    """Prefix-filter join that holds the intermediate tables shared by both passes.

    ``signatures`` has one row per input row, ``sets`` one per distinct set (identified by its smallest
    id), and ``postings`` one per group and prefix shingle that also appears in another set's prefix.
    Joins on a set, group or shingle are salted, since any of these keys can be heavily skewed.
    """

    def __init__(
        self,
        texts: DataFrame,
        words: int,
        threshold: float,
        counters: int,
        scratch: ScratchSpace,
    ) -> None:
        if words < 1 or not 0.01 <= threshold <= 1:
            raise ValueError("words must be positive, and threshold from 0.01 to 1")
        self._texts = texts
        self._scratch = scratch
        self._shingles_of = _Shingler(words)
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self.signatures = self._signatures(counters)
        valid_signatures = self.signatures.filter("id IS NOT NULL AND size > 0")
        self._linkable = valid_signatures.withColumn(
            "group_id", F.xxhash64("size", "prefix")
        )
        by_set = self._linkable.groupBy("digest", "group_id", "size", *_BITMAP)
        self.sets = scratch.table(
            by_set.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        self._groups = scratch.table(
            self._linkable.groupBy("group_id", "prefix").agg(
                F.expr("min(id) AS first"),
                F.expr("count(*) AS rows"),
                F.expr(
                    "min(xxhash64(digest)) != max(xxhash64(digest)) AS several_sets"
                ),
            )
        )
        self._hot_groups = HotKeys(
            self._groups.filter("several_sets"), ["group_id"], "rows"
        )
        self.postings, self._hot_shingles = self._postings()

    def _signatures(self, counters: int) -> DataFrame:
        shingler = self._shingles_of
        max_distance = 1 - self._threshold
        counts = self._texts.sparkSession.sparkContext.broadcast(
            _estimate_document_frequencies(self._texts, shingler, counters)
        )

        def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
            for text_id, shingles in shingler(rows):
                frequencies = counts.value[shingles & (counters - 1)].astype(np.int64)
                frequency_order = np.sort(
                    frequencies << 31 | np.arange(len(shingles))
                ) & (2**31 - 1)
                prefix_len = (
                    len(shingles) * max_distance.numerator // max_distance.denominator
                    + 1
                    + len(shingles) // _BITMAP_BITS
                )
                prefix = shingles[frequency_order[:prefix_len]]
                parity = (
                    np.bincount(
                        shingles >> 32 & (_BITMAP_BITS - 1), minlength=_BITMAP_BITS
                    )
                    & 1
                )
                bitmap = np.packbits(parity).view(np.int64).tolist()
                yield text_id, len(shingles), xxh3_128_digest(
                    shingles.tobytes()
                ), prefix, *bitmap

        bitmap_columns = ", ".join(f"{word} BIGINT" for word in _BITMAP)
        schema = f"id BIGINT, size BIGINT, digest BINARY, prefix ARRAY<BIGINT>, {bitmap_columns}"
        signatures = self._scratch.table(
            map_rows(self._texts, compute_signatures, schema)
        )
        counts.unpersist()
        return signatures

    def _postings(self) -> tuple[DataFrame, HotKeys]:
        postings = self._groups.select(
            "group_id",
            "several_sets",
            F.posexplode("prefix").alias("position", "shingle"),
        )
        shingle_counts = postings.groupBy("shingle").agg(
            F.expr("sum(1 + int(several_sets)) AS uses")
        )
        shared_shingles = self._scratch.table(shingle_counts.filter("uses > 1"))
        hot_keys = HotKeys(shared_shingles, ["shingle"], "uses")
        frequency_flags = shared_shingles.selectExpr(
            "shingle", f"uses > {CROWD} AS crowded"
        ).hint("shuffle_hash")
        return (
            self._scratch.table(
                hot_keys.join(
                    postings.drop("several_sets"), frequency_flags, "group_id"
                )
            ),
            hot_keys,
        )

    def members(self) -> DataFrame:
        """Return ``(id, set_id)`` for every document with a non-empty shingle set."""
        sets = self.sets.selectExpr("digest", "copies", "id AS set_id")
        return skew_join(self._linkable, sets, ["digest"], "copies", "id").select(
            "id", "set_id"
        )

    def _is_enough(self, overlap: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (F.col("a.size") + F.col("b.size")) * numerator
        )

    def _bitmaps_allow(self, diff_template: str) -> Column:
        """Build the bitmap filter: each differing parity bit implies a shingle that is in only one of the sets."""
        distance = " + ".join(
            f"bit_count({diff_template.format(word)})" for word in _BITMAP
        )
        return self._is_enough(F.expr(f"(a.size + b.size - ({distance})) DIV 2"))

    def _groups_may_match(self) -> Column:
        position_filter = self._is_enough(
            F.expr(
                f"least(a.size - a.position, b.size - b.position) + {_EXTRA_SHINGLES}"
            )
        )
        return position_filter & self._bitmaps_allow(
            "(a.and_{0} & ~b.or_{0}) | (b.and_{0} & ~a.or_{0})"
        )

    def _entries(self, postings: DataFrame, sets: DataFrame, *key: str) -> DataFrame:
        """Join postings to the size, smallest id and bitmap bounds of each group, or of each subgroup by ``key``."""
        agg_exprs = "min(id) AS id", "count(*) AS members", *_BITMAP_BOUNDS
        subgroups = sets.groupBy("group_id", "size", *key).agg(*map(F.expr, agg_exprs))
        return self._scratch.table(self._hot_groups.join(subgroups, postings, "id"))

    def pairs_with_heads(self) -> DataFrame:
        """Return first-pass candidates, pairing sets and groups with a representative.

        Each set is paired with the first set in its group. For each frequent shingle in the group's prefix,
        that first set is paired with the group that has the shingle at the earliest position.
        """
        entries = self._entries(self.postings.filter("crowded"), self.sets)
        representative = F.min_by(F.struct("*"), F.struct("position", "id")).alias("b")
        representatives = self._scratch.table(
            entries.groupBy("shingle").agg(representative)
        )
        inter_group = self._hot_shingles.join(
            _as_join_side("a", entries, "shingle"), representatives, "a.id"
        ).filter(self._groups_may_match())
        intra_group = self._hot_groups.join(
            self.sets, self._groups.filter("several_sets"), "id"
        )
        pairs = intra_group.selectExpr("id", "first AS other").union(
            inter_group.select("a.id", "b.id")
        )
        return pairs.filter("id != other").distinct()

    def pairs_across(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs of ``sets`` that pass the filters and differ in ``component``.

        A frequent shingle is salted across tasks, and its largest component is never paired with itself. Two
        subgroups can therefore appear in either order, depending on the shingle, so pairs are put in canonical
        order before counting.
        """
        entries = self._entries(self.postings, sets, "component")
        shingle_stats = self._scratch.table(
            entries.filter("crowded")
            .groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.sum("count").alias("uses"),
            )
        )
        num_salts_expr = f"ceil(uses / {POSTINGS_PER_TASK}) AS salts"
        entries = (
            skew_join(
                entries.filter("crowded"), shingle_stats, ["shingle"], "uses", "id"
            )
            .selectExpr(
                *entries.columns, "component = largest AS in_largest", num_salts_expr
            )
            .union(entries.filter("NOT crowded").selectExpr("*", "false", "1L"))
        )
        replicated = entries.filter("NOT in_largest").withColumn(
            "salt", F.expr("explode(sequence(0, salts - 1))")
        )
        salted = entries.withColumn("salt", F.expr("pmod(xxhash64(id), salts)"))
        subgroups = [
            F.struct(f"{side}.group_id", f"{side}.component", f"{side}.members")
            for side in ("a", "b")
        ]
        pairs = self._scratch.table(
            _as_join_side("a", replicated, "shingle", "salt")
            .join(_as_join_side("b", salted, "shingle", "salt"), ["shingle", "salt"])
            .filter(
                F.expr("b.in_largest OR a.component < b.component")
                & self._groups_may_match()
            )
            .groupBy(
                F.least(*subgroups).alias("part"),
                F.greatest(*subgroups).alias("other_part"),
                F.expr(f"{_EXTRA_SHINGLES} AS extra"),
            )
            .count()
            .filter("count > extra")
            .selectExpr("part AS a", "other_part AS b")
        )
        member_pairs = self._expanded(pairs, sets).filter(
            self._bitmaps_allow("a.{0} ^ b.{0}")
        )
        return member_pairs.selectExpr("a.id AS id", "b.id AS other")

    def _expanded(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Expand each pair of subgroups ``a`` and ``b`` into pairs of their members.

        A group can be skewed by its member count, its partner count or both, so each join side has its own salt.
        """
        endpoints = pairs.selectExpr("a.group_id", "b.members").union(
            pairs.selectExpr("b.group_id", "a.members")
        )
        hot_by_members = self._hot_groups
        hot_by_partners = HotKeys(
            endpoints.groupBy("group_id").agg(F.sum("members").alias("partners")),
            ["group_id"],
            "partners",
        )
        join_key = ["group_id", "component", "member_salt", "partner_salt"]
        members = sets.withColumn(
            "member_salt", hot_by_members.one_salt("id")
        ).withColumn("partner_salt", hot_by_partners.every_salt())
        for side, partner in (("a", "b"), ("b", "a")):
            pairs = (
                pairs.select(f"{side}.group_id", f"{side}.component", partner)
                .withColumn("partner_salt", hot_by_partners.one_salt(partner))
                .withColumn("member_salt", hot_by_members.every_salt())
                .join(_as_join_side(side, members, *join_key), join_key)
            )
        return pairs.select("a", "b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``(id, other, jaccard)`` for the candidate pairs whose full shingle sets meet the threshold."""
        shingler = self._shingles_of
        threshold = self._threshold

        def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (text_id, shingles.tobytes()) for text_id, shingles in shingler(rows)
            )

        def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
            for text_id, other_id, left_shingles, right_shingles in rows:
                merged = np.sort(
                    np.frombuffer(left_shingles + right_shingles, np.int64)
                )
                overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
                if overlap and overlap >= threshold * (len(merged) - overlap):
                    yield text_id, other_id, overlap / (len(merged) - overlap)

        pairs = self._scratch.table(pairs)
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", F.lit(None).cast("double"))
        candidate_ids = pairs.selectExpr("explode(array(id, other)) AS id").distinct()
        texts = (
            apply_bloom_filter(self._texts, candidate_ids)
            .join(candidate_ids, "id", "left_semi")
            .distinct()
        )
        sets = self._scratch.table(
            map_rows(texts, compute_shingles, "id BIGINT, ours BINARY")
        )
        left_salt, right_salt = (
            Salt.measure(pairs, [column], ["id", "other"]) for column in ("id", "other")
        )
        joined = right_salt.join(
            left_salt.join(pairs, sets), sets.toDF("other", "theirs")
        )
        schema = "id BIGINT, other BIGINT, jaccard DOUBLE"
        return self._scratch.table(
            map_rows(
                joined.select("id", "other", "ours", "theirs"), verify_pairs, schema
            )
        )


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("data")
    )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def near_duplicate_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if their Jaccard similarity is at least ``threshold``, using exact arithmetic.
    """
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        join = _PrefixJoin(
            _texts(docs, id_column, text_column), words, threshold, counters, scratch
        )
        initial_links = join.verified(join.pairs_with_heads()).drop("jaccard")
        labels = find_connected_components(
            initial_links.union(join.members().filter("id != set_id")), scratch
        )
        remaining_links = join.verified(
            join.pairs_across(scratch.table(_with_component_labels(join.sets, labels)))
        ).drop("jaccard")
        if not remaining_links.isEmpty():
            labels = find_connected_components(labels.union(remaining_links), scratch)
        result = _with_component_labels(join.signatures, labels).select(
            "id", "size", "component"
        )
        return scratch.result(result).toDF(id_column, "n_shingles", "component_id")


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = COUNTERS,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, with the smaller id first.

    Exact duplicates are not expanded, but every pair of near duplicates is listed. If only the clusters
    are needed, ``near_duplicate_components`` finds them without enumerating all pairs.
    """
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        join = _PrefixJoin(
            _texts(docs, id_column, text_column), words, threshold, counters, scratch
        )
        links = join.verified(
            join.pairs_across(join.sets.withColumn("component", F.col("id")))
        )
        ordered = links.selectExpr(
            "least(id, other) AS id", "greatest(id, other) AS other", "jaccard"
        )
        return SimilarPairs(
            scratch.result(ordered.distinct()),
            scratch.result(join.members().distinct()),
        )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicating its rows by id and text."""
    components = near_duplicate_components(
        docs, words, threshold, id_column, text_column
    )
    temp_column = unique_column_name(docs, "dropped")
    duplicate_ids = components.filter(F.col(id_column) != F.col("component_id")).select(
        F.col(id_column).alias(temp_column)
    )
    return docs.join(
        duplicate_ids, F.col(id_column) == F.col(temp_column), "left_anti"
    ).dropDuplicates([id_column, text_column])
