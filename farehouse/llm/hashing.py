"""Vectorized, non-cryptographic 64-bit hashing of integers and arbitrary substrings."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_uint64(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the pseudorandom value at position ``index`` in each seed's SplitMix64 stream."""
    return mix64(
        seeds + (np.atleast_1d(index).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )


class SubstringHasher:
    """Polynomial rolling hash that uses prefix sums to hash any substring in constant time."""

    def __init__(self) -> None:
        self._letters = random_uint64(np.zeros(256, np.uint64), np.arange(256))
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Precompute prefix sums over the bytes that subsequent calls will hash."""
        if len(self._powers) <= len(data):
            capacity = len(data) + len(data) // 8 + 1
            self._powers = np.cumprod(np.full(capacity, GOLDEN_GAMMA))
            self._inverses = np.cumprod(
                np.full(capacity, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
            )
        terms = self._letters.take(data)
        terms *= self._powers[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``data[start:end]`` for each start and end."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Hash every sliding window of ``window_size`` bytes. The high bits are better mixed than the low bits."""
        hashes = self._sums[window_size:] - self._sums[:-window_size]
        hashes *= self._inverses[: len(hashes)]
        return hashes
