"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
KNOWN_WORDS = 600_000
FACTORS = np.random.default_rng(5).integers(1, 2**62, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Whole numbers spread evenly over 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, kept from one text to the next."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_words = WordHashes()


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of :data:`WORDS` words of a UTF-8 text, sorted.

    Words lie between ASCII blanks; A-Z count as a-z. A text with fewer words
    has one shingle, a text without words none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_words) > KNOWN_WORDS:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, FACTORS[WORDS] * np.uint64(width), np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * FACTORS[i]
    return np.unique(mixed(total))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the common shingles reach ``percent`` times all."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
