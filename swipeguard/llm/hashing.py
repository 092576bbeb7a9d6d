"""64-bit hashing of words and sliding windows, vectorized with NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Large odd multipliers from the SplitMix64 generator.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Texts are hashed in batches of this size so that the arrays fit in the CPU cache.
HASH_BATCH_BYTES = 2**16

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and the offsets that delimit each text's hashes."""
    data = b" ".join([b"", *texts, b" " * 16])
    values = np.frombuffer(data, np.uint8)
    is_space = (values == ord(" ")) | ((values >= ord("\t")) & (values <= ord("\r")))
    bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    # Nearly every word fits in two 8-byte integers, so read those for all words at once.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(MULTIPLIERS[0])
    for offset in (0, 8):
        word_masks = _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        hashes = mix64(hashes ^ (uint64_view[starts + offset] & word_masks))
    long_idx = np.flatnonzero(lengths > 16)
    hashes[long_idx] = np.fromiter(
        (
            xxh3_64_intdigest(data[a:b])
            for a, b in bounds.reshape(-1, 2)[long_idx].tolist()
        ),
        "u8",
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MULTIPLIERS[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MULTIPLIERS[2])
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class RollingHash:
    """Rabin-Karp rolling hash that evaluates each window as a polynomial in an odd ``base``, modulo 2**64.

    A window's hash is the difference of two prefix sums, rescaled to position zero, so its cost
    is independent of the window width.
    """

    def __init__(self, base: int = MULTIPLIERS[0]) -> None:
        self._base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, values: np.ndarray, width: int) -> np.ndarray:
        num_windows = len(values) - width + 1
        if num_windows <= 0:
            return np.empty(0, np.uint64)
        if len(self._powers) < len(values):
            self._powers = np.full(len(values), self._base, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(values), pow(self._base, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[width:] - prefix_sums[:num_windows]) * self._inverse_powers[
            :num_windows
        ]
