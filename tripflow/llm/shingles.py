"""Hashes of words and of runs of words, for whole texts at a time."""

import numpy as np

SHINGLE_WORDS = 5

_random = np.random.default_rng(11)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Letters and digits; every byte of a character beyond ASCII counts as part of a word.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text in lower case, in order; null has no words."""
    octets = np.frombuffer((text or "").lower().encode(), dtype=np.uint8)
    inside = _IN_WORD[octets]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    return mix(np.add.reduceat(BYTE_CODES[octets[inside]] * powers[place], first))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; shorter texts have none."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * BASE + words[k : k + count]
    return mix(total)
