"""Byte-level BPE with the tiktoken library and a local rank file.

Special tokens are not supported: their strings are encoded as ordinary text. Decoding returns raw bytes,
since a slice of ids may end mid-character. Rows are independent, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.columns import text_bytes, with_derived_columns
from swipeguard.llm.tasks import apply_row_udf

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 2**16
MAX_RANKS = 2**20

# Positions where a SPLIT_PATTERN match always ends and the two sides tokenize independently.
_SAFE_BOUNDARY = regex.compile(
    r"[^\p{White_Space}](?=[ \t\r\n])|[0-9A-Za-z一-龥](?=[,.;/。，])"
)
# The part of a very long whitespace run that forms one SPLIT_PATTERN match. It would overflow tiktoken's regex stack.
_LONG_BLANK = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)
_TOKEN_DTYPE = np.dtype("<u4")


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from ``path``, which defaults to ``RANK_FILE`` under ``$TOKENIZER_DIR``.

    Local paths are read on the driver, and URLs are read through Spark.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).take(MAX_RANKS + 1)]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.readlines()
    if len(lines) > MAX_RANKS:
        raise ValueError(
            f"{path} has more than {MAX_RANKS} lines, too many for a vocabulary"
        )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(str.split, lines))
    }


def split_at_token_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks of about ``chunk_size`` characters without changing its tokenization."""
    start = 0
    while len(text) - start > chunk_size and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_size - 1)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _encode_text(
    text: str,
    chunk_size: int,
    split_bpe: tiktoken.Encoding,
    unsplit_bpe: tiktoken.Encoding,
) -> np.ndarray:
    ids = []
    for chunk in split_at_token_boundaries(text, chunk_size):
        for index, part in enumerate(
            _LONG_BLANK.split(chunk) if len(chunk) > chunk_size else [chunk]
        ):
            ids.append(
                np.array(
                    (unsplit_bpe if index % 2 else split_bpe).encode_ordinary(part),
                    _TOKEN_DTYPE,
                )
            )
    return np.concatenate(ids)


def _decode_tokens(
    ids: np.ndarray, chunk_size: int, encoding: tiktoken.Encoding
) -> bytes:
    return b"".join(
        encoding.decode_bytes(ids[i : i + chunk_size].tolist())
        for i in range(0, len(ids), chunk_size)
    )


class ByteBpe:
    """BPE tokenizer for DataFrames. The vocabulary is broadcast and compiled once per Python worker."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        piece_size: int = CHUNK_CHARACTERS,
    ) -> None:
        encodings = [
            tiktoken.Encoding(
                "byte-bpe",
                pat_str=pattern,
                mergeable_ranks=dict(ranks),
                special_tokens={},
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        ]
        self._encodings = spark.sparkContext.broadcast(encodings)
        self._piece_size = piece_size

    def encode(
        self,
        docs: DataFrame,
        text_column: str = "text",
        packed: bool = False,
        round_trip: bool = False,
    ) -> DataFrame:
        """Tokenize each row's full text, adding ``token_ids`` and the token count ``n_tokens``.

        ``packed`` stores the ids as one binary value of little-endian unsigned 32-bit integers instead of
        an array. ``round_trip`` decodes the ids in the same pass and adds the bytes as ``decoded``. Null and
        empty texts have no tokens, and invalid UTF-8 bytes are encoded as U+FFFD.
        """
        encodings = self._encodings
        chunk_size = self._piece_size

        def encode_text(data: bytes) -> tuple:
            ids = _encode_text(
                data.decode(errors="replace"), chunk_size, *encodings.value
            )
            decoded = (
                _decode_tokens(ids, chunk_size, encodings.value[0])
                if round_trip
                else None
            )
            return ids.tobytes() if packed else ids.astype(np.int32), len(ids), decoded

        schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT, decoded BINARY"
        output_columns = ["token_ids", "n_tokens", *(["decoded"] if round_trip else [])]
        result = apply_row_udf(encode_text, schema, text_bytes(text_column))
        return with_derived_columns(
            docs, result, lambda value: {name: value[name] for name in output_columns}
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode each row's token ids, packed or unpacked, into a binary ``decoded`` column.

        The result is null if the ids are null or truncated, or if any id is null or out of vocabulary.
        """
        encodings = self._encodings
        chunk_size = self._piece_size

        def decode_ids(ids: bytes | list[int] | None) -> tuple:
            try:
                id_array = (
                    np.frombuffer(ids, _TOKEN_DTYPE)
                    if isinstance(ids, bytes)
                    else np.array(ids, _TOKEN_DTYPE)
                )
                return (_decode_tokens(id_array, chunk_size, encodings.value[0]),)
            except (KeyError, OverflowError, TypeError, ValueError):
                return (None,)

        result = apply_row_udf(decode_ids, "decoded BINARY", F.col(ids_column))
        return with_derived_columns(
            df, result, lambda value: {"decoded": value["decoded"]}
        )
