"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent character n-grams of a language or a document, ordered by descending
count and then by code. The out-of-place distance sums the differences between each n-gram's rank in
the document profile and in a language profile. N-grams have one to three lowercased letters or marks;
all other characters are treated as the space between words. Texts are never truncated.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.llm.columns import text_bytes, with_derived_columns
from swipeguard.llm.hashing import run_starts
from swipeguard.llm.tasks import chunks, map_rows, apply_row_udf

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 2**18
CHARACTERS_AT_ONCE = 2**19

_SPACE = ord(" ")
# An n-gram is encoded by packing its code points into one integer, using this many bits for each.
_BITS = 21


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ),
        "i4",
    )


def _count_ngrams(
    text: str, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram codes of a text in ascending order, along with their counts."""
    code_points = folding_table[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")]
    in_word = code_points != _SPACE
    code_points = code_points[np.concatenate(([True], in_word[1:] | in_word[:-1]))]
    ngrams = counts = np.empty(0, np.int64)
    for start in range(0, len(code_points) - 1, CHARACTERS_AT_ONCE):
        unigrams = code_points[start : start + CHARACTERS_AT_ONCE + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _BITS | unigrams[1:]
        trigrams = (bigrams[:-1] << _BITS | unigrams[2:])[unigrams[1:-1] != _SPACE]
        unigrams = unigrams[:CHARACTERS_AT_ONCE]
        codes = np.sort(
            np.concatenate(
                (
                    unigrams[unigrams != _SPACE],
                    bigrams[:CHARACTERS_AT_ONCE],
                    trigrams,
                    ngrams,
                )
            )
        )
        starts = run_starts(codes)
        merged_ngrams = codes[starts]
        merged_counts = np.diff(starts, append=len(codes))
        merged_counts[np.searchsorted(merged_ngrams, ngrams)] += counts - 1
        ngrams, counts = merged_ngrams, merged_counts
    return ngrams, counts


def _decode_ngram(code: int) -> str:
    return "".join(
        chr(code_point)
        for shift in (2 * _BITS, _BITS, 0)
        if (code_point := code >> shift & (2**_BITS - 1))
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _BITS * position
        for position, character in enumerate(reversed(ngram))
    )


def learn_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Build language profiles ``(lang, rank, gram)`` from all labelled texts, with zero-based ranks.

    Every row with a non-null language is counted, including duplicates. A language whose texts
    contain no letters gets no profile.
    """
    folding_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_case_folding_table()
    )

    def count_ngrams_by_language(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunks(rows, 4 * CHARACTERS_AT_ONCE, lambda row: len(row[1])):
            texts_by_language = defaultdict(list)
            for language, data in chunk:
                texts_by_language[language].append(data)
            for language, parts in texts_by_language.items():
                ngrams, counts = _count_ngrams(
                    b" ".join(parts).decode(errors="replace"), folding_broadcast.value
                )
                yield language, ngrams, counts

    def decode_profile_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (language, rank - 1, _decode_ngram(code)) for language, rank, code in rows
        )

    labelled = docs.filter(F.isnotnull(language_column))
    texts = labelled.select(
        F.col(language_column).cast("string").alias("lang"),
        text_bytes(text_column).alias("data"),
    )
    ngram_counts = (
        map_rows(
            texts,
            count_ngrams_by_language,
            "lang STRING, code ARRAY<BIGINT>, uses ARRAY<BIGINT>",
        )
        .select("lang", F.inline(F.arrays_zip("code", "uses")))
        .groupBy("lang", "code")
        .agg(F.sum("uses").alias("uses"))
    )
    # Spark also applies the rank limit within each task, before shuffling by language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "code")
    )
    top_ngrams = ngram_counts.select("lang", rank.alias("place"), "code").filter(
        F.col("place") <= size
    )
    return map_rows(
        top_ngrams, decode_profile_rows, "lang STRING, rank INT, gram STRING"
    )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add the nearest language, ``lang_pred``, and its ``score`` to every row.

    The score is 1 if all n-gram ranks match the language profile, and 0 if the profile contains none
    of the n-grams. Ties are broken by language name. Null texts and texts without letters get ``und``
    with score 0, as do all texts if there are no profiles. Predictions use only the text column.
    """
    entries = (
        profiles.filter(F.col("rank") < size)
        .select("lang", "rank", "gram")
        .take(MAX_PROFILE_ROWS + 1)
    )
    if len(entries) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have more than {MAX_PROFILE_ROWS} rows; are the labels really languages?"
        )
    languages = sorted({entry.lang for entry in entries})
    language_ids = {
        language: language_id for language_id, language in enumerate(languages)
    }
    index = np.array(
        sorted(
            (_encode_ngram(ngram), language_ids[lang], rank)
            for lang, rank, ngram in entries
        ),
        np.int64,
    )
    model = docs.sparkSession.sparkContext.broadcast(
        (_build_case_folding_table(), *np.ascontiguousarray(index.reshape(-1, 3).T))
    )

    def predict_language(data: bytes) -> tuple:
        text = data.decode(errors="replace")
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        folding_table, model_ngrams, model_languages, model_ranks = model.value
        ngrams, counts = _count_ngrams(text, folding_table)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        match_starts = np.searchsorted(model_ngrams, doc_profile, "left")
        match_counts = (
            np.searchsorted(model_ngrams, doc_profile, "right") - match_starts
        )
        doc_ranks = np.repeat(np.arange(len(doc_profile)), match_counts)
        matches = (
            np.arange(len(doc_ranks))
            + (match_starts - match_counts.cumsum() + match_counts)[doc_ranks]
        )
        # A missing n-gram has the maximum distance, ``size``, so a match scores ``size`` minus its rank difference.
        scores = np.bincount(
            model_languages[matches],
            size - np.abs(model_ranks[matches] - doc_ranks),
            len(languages),
        )
        return languages[scores.argmax()], float(
            scores.max() / (size * len(doc_profile))
        )

    result = apply_row_udf(
        predict_language, "lang_pred STRING, score DOUBLE", text_bytes(text_column)
    )
    return with_derived_columns(
        docs,
        result,
        lambda value: {"lang_pred": value["lang_pred"], "score": value["score"]},
    )
