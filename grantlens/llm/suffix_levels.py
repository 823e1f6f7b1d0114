"""Hashes of byte strings at every position, and sorted levels of them.

Two texts that share 50 bytes also share the lowest 16-byte hash among them.
So a text is cut into stretches of window starts with the same lowest hash,
its anchor, and one entry stands for all windows that start in a stretch.
Entries are ordered by anchor, then by a hash of everything their windows
cover.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW, ANCHOR = 50, 16
LONGEST_STRETCH = 48
#: An entry's key has the anchor in its upper bits and the hash of its bytes below.
ANCHOR_BITS, KEY_CONTENT_BITS = 44, 20
BYTE_HASHES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR, SPREAD, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    value = a * FACTOR + b
    value = (value ^ (value >> HALF)) * SPREAD
    return value ^ (value >> HALF)


def string_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the :data:`ANCHOR`, of twice as many and of the :data:`WINDOW`
    bytes from each position."""
    two = _paired(BYTE_HASHES[text[:-1]], BYTE_HASHES[text[1:]])
    found, size = two, 2
    while size < ANCHOR:
        found, size = _paired(found[:-size], found[size:]), 2 * size
    wide = _paired(found[:-ANCHOR], found[ANCHOR:])
    windows = _paired(_paired(wide[: len(text) - WINDOW + 1], found[32 : len(text) - 17]), two[48:])
    return found, wide, windows


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass(frozen=True)
class Stretches:
    """The first and last window start of each stretch of a text, with its
    key and a hash of the bytes that its windows cover. ``wide`` and
    ``windows`` have the hashes of 32 and 50 bytes from each position."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    content: np.ndarray
    wide: np.ndarray
    windows: np.ndarray

    def cores(self) -> np.ndarray:
        """For each window the lowest hash of 32 bytes in it. Equal windows
        have the same one, and few others do."""
        return _lowest(self.wide, WINDOW - 2 * ANCHOR + 1) if len(self.windows) else self.windows


def stretches(text: np.ndarray) -> Stretches:
    if len(text) < WINDOW:
        return Stretches(*(np.zeros(0, t) for t in (np.int64, np.int64, *[np.uint64] * 4)))
    anchors, wide, windows = string_hashes(text)
    lowest = _lowest(anchors, WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    length = np.diff(np.append(first, len(lowest)))
    if length.max() > LONGEST_STRETCH:  # a text that repeats itself
        parts = -(-length // LONGEST_STRETCH)
        within = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
        first = np.repeat(first, parts) + within * LONGEST_STRETCH
    last = np.append(first[1:], len(lowest)) - 1
    # Both windows together cover all bytes, as a stretch is shorter than one.
    content = _paired(_paired(windows[first], windows[last]), (last - first).astype(np.uint64))
    rest = np.uint64(KEY_CONTENT_BITS)
    key = (lowest[first] * SPREAD) >> rest << rest | content >> np.uint64(64 - KEY_CONTENT_BITS)
    return Stretches(first, last, key, content, wide, windows)


@dataclass
class SuffixLevels:
    """A logarithmic family of sorted arrays of entries.

    A new batch is sorted and scanned against all levels; entries that no
    level has become the smallest level. Levels of similar size merge, so each
    entry is merged a logarithmic number of times. An array has the columns
    key, content and document; batches come in the order of documents.
    """

    levels: list[np.ndarray] = field(default_factory=list)

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Add entries (rows); says for each whether an earlier document has it."""
        order = np.lexsort((batch[:, 2].view(np.int64), batch[:, 1], batch[:, 0]))
        rows = batch[order]
        new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
        starts = np.flatnonzero(new)
        entries, run = rows[starts], new.cumsum() - 1
        earliest, known = entries[:, 2].view(np.int64).copy(), np.zeros(len(entries), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[:, 0], entries[:, 0]), len(level) - 1)
            same = (level[at, :2] == entries[:, :2]).all(1)
            earliest[same] = np.minimum(earliest[same], level[at[same], 2].view(np.int64))
            known |= same
        repeated = np.empty(len(rows), bool)
        repeated[order] = earliest[run] < rows[:, 2].view(np.int64)
        if not known.all():
            self.levels.append(entries[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(_merged([self.levels.pop(), self.levels.pop()]))
        return repeated

    def ambiguous(self) -> np.ndarray:
        """The entries whose anchor several entries share. Their documents may
        have a part of their windows in common."""
        if not self.levels:
            return np.zeros((0, 3), np.uint64)
        entries = _merged(self.levels)
        anchor = entries[:, 0] >> np.uint64(64 - ANCHOR_BITS)
        same = np.append(anchor[1:] == anchor[:-1], False)
        return entries[same | np.append(False, same[:-1])]


def _merged(levels: list[np.ndarray]) -> np.ndarray:
    both = np.concatenate(levels)
    return both[np.lexsort((both[:, 1], both[:, 0]))]
