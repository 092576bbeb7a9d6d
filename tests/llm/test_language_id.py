from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from swipeguard.llm import language_id
from swipeguard.llm.language_id import identify_languages, learn_profiles
from tests.builders import records
from tests.llm.corpora import SYLLABLES, documents, generate_text, collect_results

PROFILE_SIZE = 60


def build_ngram_profile(text: str) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:PROFILE_SIZE]


def profile_similarity(doc_profile: list[str], lang_profile: list[str]) -> float:
    distance = sum(
        abs(rank - lang_profile.index(ngram)) if ngram in lang_profile else PROFILE_SIZE
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (PROFILE_SIZE * len(doc_profile))


def test_profiles_and_scores_match_reference_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 97)
    rng = random.Random(4)
    training_rows = [
        {"lang": lang, "text": generate_text(rng, 90, lang).title()}
        for lang in [*SYLLABLES] * 4
    ]
    invalid_rows = [
        {"lang": None, "text": "qqq " * 999},
        {"lang": "ka", "text": None},
        {"lang": "digits", "text": "123"},
    ]
    profiles_df = learn_profiles(
        documents(spark, training_rows + invalid_rows), PROFILE_SIZE
    )
    text_by_lang = {
        lang: " ".join(row["text"] for row in training_rows if row["lang"] == lang)
        for lang in sorted(SYLLABLES)
    }
    expected_profiles = {
        lang: build_ngram_profile(text) for lang, text in text_by_lang.items()
    }
    learned_ngrams = [
        (row["lang"], row["gram"]) for row in records(profiles_df, "lang", "rank")
    ]
    assert learned_ngrams == [
        (lang, ngram) for lang, ngrams in expected_profiles.items() for ngram in ngrams
    ]

    texts = [
        generate_text(rng, num_words, lang) + "! 42"
        for lang in SYLLABLES
        for num_words in (3, 200)
    ]
    predictions = collect_results(
        identify_languages(documents(spark, texts), profiles_df, PROFILE_SIZE),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions] == [
        lang for lang in SYLLABLES for _ in range(2)
    ]
    expected_scores = [
        max(
            profile_similarity(build_ngram_profile(text), ngrams)
            for ngrams in expected_profiles.values()
        )
        for text in texts
    ]
    assert [score for _, score in predictions] == pytest.approx(expected_scores)


def test_handles_non_alphabetic_text_ties_and_long_text_without_truncation(spark):
    rng = random.Random(5)
    shared_text = generate_text(rng, 300)
    texts = {"b": shared_text, "a": shared_text, "zh": generate_text(rng, 300, "zh")}
    training_rows = [{"lang": lang, "text": text} for lang, text in texts.items()]
    long_text = generate_text(rng, 500) * 100 + generate_text(rng, 500, "zh") * 900
    rows = [
        None,
        "",
        " 12 ?! 💳",
        shared_text,
        {"doc_id": 3, "text": shared_text, "lang": "zh"},
        "ᚠᚢᚦ",
        long_text,
    ]
    predictions_df = identify_languages(
        documents(spark, rows),
        learn_profiles(documents(spark, training_rows), PROFILE_SIZE),
        PROFILE_SIZE,
    )
    *predictions, long_text_prediction = collect_results(
        predictions_df, "lang_pred", "score"
    )
    assert predictions == [("und", 0)] * 3 + [("a", 1)] * 2 + [("a", 0)]
    assert long_text_prediction[0] == "zh"


def test_language_is_undetermined_without_profiles(spark):
    docs = documents(spark, ["no labels"])
    assert collect_results(
        identify_languages(docs, learn_profiles(docs)), "lang_pred", "score"
    ) == [("und", 0)]
