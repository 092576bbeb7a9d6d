from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from swipeguard.llm.byte_bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    split_at_token_boundaries,
)
from tests.builders import column
from tests.llm.corpora import documents, generate_text, collect_results


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.text(" \n\t\xa0 \x1cas'1.,é中。", max_size=60), st.integers(1, 9))
def test_chunking_preserves_pretokenization(text, chunk_size):
    matches = [
        match
        for chunk in split_at_token_boundaries(text, chunk_size)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, plain, packed):
    texts = [
        None,
        "",
        " ",
        "It's  2026,\n\n  isn't it? ",
        "<|endoftext|>",
        "💳\0中文。" * 99,
        "same",
        "same",
    ]
    texts += [
        generate_text(random.Random(3), 50_000, "gr"),
        "a" * 20_000,
        "x" + " \n" * 3000 + " y" + "\n" * 5000,
    ]
    tokenizer = ByteBpe(spark, ranks, piece_size=50)
    encoded_df = tokenizer.encode(
        documents(spark, texts), packed=packed, round_trip=True
    )
    decoded_df = tokenizer.decode(encoded_df.withColumnRenamed("decoded", "at_once"))
    actual = collect_results(decoded_df, "token_ids", "n_tokens", "at_once", "decoded")
    for text, (ids, num_tokens, *decoded) in zip(texts, actual, strict=True):
        expected = plain.encode_ordinary(text or "")
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids, num_tokens) == (
            expected,
            len(expected),
        )
        assert decoded == [(text or "").encode()] * 2


def test_encode_handles_long_whitespace_run_and_invalid_utf8(spark, ranks):
    docs = spark.sql(
        "SELECT explode(array(concat(space(1200000), 'x'), string(X'61FF62'))) AS text"
    )
    decoded = column(
        ByteBpe(spark, ranks).encode(docs, round_trip=True).select("decoded"), "decoded"
    )
    assert decoded == [b" " * 1_200_000 + b"x", "a�b".encode()]


def test_decode_returns_raw_bytes_or_null(spark, ranks, plain):
    partial_char_ids = plain.encode_ordinary("💳")[:1]
    cases = [partial_char_ids, [], None, [None], [-1], [10**6]]
    df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id INT, token_ids ARRAY<INT>"
    )
    decoded = column(ByteBpe(spark, ranks).decode(df), "decoded", "doc_id")
    assert decoded == ["💳".encode()[:2], b"", None, None, None, None]


def test_read_ranks_accepts_url(spark, ranks):
    assert (
        read_ranks(spark, Path(os.environ["TOKENIZER_DIR"], RANK_FILE).as_uri())
        == ranks
    )
