"""Vectorized 64-bit fingerprints of byte strings and of word or line n-grams."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def machine_words(data: bytes) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()


def leading_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    """Mask each word from :func:`machine_words` to its first ``n_bytes`` bytes."""
    return words if n_bytes >= 8 else words & np.uint64((1 << 8 * n_bytes) - 1)


def ngram_fingerprints(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte n-gram at each start offset, given the :func:`machine_words` of the text."""
    state = np.full(len(starts), GOLDEN_RATIO_64)
    for offset in range(0, width, 8):
        state ^= leading_bytes(words[offset:].take(starts), width - offset)
        state = mix64(state)
    return state


def rolling_fingerprints(items: Sequence[bytes], width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``width`` consecutive items, using prefix sums of their hashes."""
    n_windows = len(items) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))
    prefix_sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(items), GOLDEN_RATIO_64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(
        n_windows, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    ).cumprod()
    return mix64((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers)


def row_fingerprints(*columns: np.ndarray) -> np.ndarray:
    """Compute one fingerprint per row from the given integer columns."""
    state = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        state = mix64(state + GOLDEN_RATIO_64 + values.astype(np.uint64))
    return state


def assign_buckets(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each fingerprint to a bucket based on its upper 32 bits."""
    return (fingerprints >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, return the minimum of the int64 ``values`` across all rows with the same key."""
    codes, unique_keys = pd.factorize(keys)
    min_values = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, np.ascontiguousarray(values, np.int64))
    return min_values[codes]
