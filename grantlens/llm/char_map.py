"""Text normalisation by a sentencepiece model's compiled character map.

The map is a double-array trie over UTF-8 bytes, followed by the replacements,
each ended by a zero byte. At every place the longest known prefix is replaced;
a character without one stays. Where each normalised character came from is kept.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORD_MARK = "▁"
FIRST = np.zeros(1, np.int32)


class CharMap:
    """The longest-prefix replacements of a compiled character map."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size :]
        self.longest = lru_cache(100_000)(self._longest)
        self.reach = 32

    def _longest(self, text: bytes) -> tuple[int, str] | None:
        """How many bytes of the start of ``text`` are replaced, and by what."""

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        units, found = self.units, None
        at = children(units[0])
        for length, byte in enumerate(text, 1):
            at ^= byte
            if at >= len(units) or units[at] & 0x800000FF != byte:
                break
            unit = units[at]
            at ^= children(unit)
            if unit >> 8 & 1:
                found = length, units[at] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(b"\0", start)].decode()


class Normalizer:
    """Normalises texts as the model's ``normalizer_spec`` says."""

    def __init__(self, spec):
        self.char_map = CharMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix = WORD_MARK if spec.escape_whitespaces else " "
        self.space = self.prefix
        self.add_prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its characters and its end, the
        byte of ``text`` that it starts from."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.char_map is None and not self.squeeze:
            starts = np.arange(len(text) + 1, dtype=np.int32)
            if not text.isascii():
                raw = np.frombuffer(text.encode(), np.uint8)
                starts = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw)).astype(np.int32)
            marked = text.replace(" ", self.space)
            return (self.prefix + marked, np.concatenate([FIRST, starts])) if self.add_prefix else (marked, starts)
        return self._by_map(text)

    def _by_map(self, text: str) -> tuple[str, np.ndarray]:
        raw, pieces, at = text.encode(), [], 0
        while at < len(raw):
            found = self.char_map and self.char_map.longest(raw[at : at + self.char_map.reach])
            if not found:
                end = at + 1
                while end < len(raw) and raw[end] & 0xC0 == 0x80:
                    end += 1
                found = end - at, raw[at:end].decode()
            pieces.append((at, found[1]))
            at += found[0]
        first = 0
        while self.squeeze and first < len(pieces) and pieces[first][1] == " ":
            first += 1
        if first == len(pieces):
            return "", np.zeros(1, np.int64)
        out, origin = "", []
        if self.add_prefix:
            out, origin = self.prefix, [pieces[first][0]]
        after_blank = self.squeeze
        for start, new in pieces[first:]:
            if after_blank:
                new = new.lstrip(" ")
            out += new.replace(" ", self.space)
            origin.extend([start] * len(new))
            if new:
                after_blank = self.squeeze and new.endswith(" ")
        origin.append(len(raw))
        kept = len(out.rstrip(self.space)) if self.squeeze else len(out)
        return out[:kept], np.array(origin[: kept + 1])
