"""Token ids of whole texts, with each distinct word tokenized once per worker.

For tokenizers whose splitting never joins text across a blank or a line
break: the ids of a text are then the ids of its words in order. The table of
known words is bounded; a word that is not in it is tokenized again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

BLANKS = str.maketrans("\n\t\r", "   ")
# Letters of one run followed by marks of one run: the tokenizer splits them
# there and ignores case, so both parts are looked up on their own.
LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*%$#&|]*)")
WORD_END = "</w>"
KNOWN_WORDS = 700_000
WORDS_AT_ONCE = 500
LONGEST_KNOWN = 40


class WordIds:
    """Ids as bytes: unsigned little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        known[""] = b""  # between two blanks
        split = [t.translate(BLANKS).split(" ") if "\t" in t or "\r" in t else t.replace("\n", " ").split(" ") for t in texts]
        ids = [list(map(known.get, words)) for words in split]
        gaps = [None in own for own in ids]
        missing = {w for words, own, gap in zip(split, ids, gaps, strict=True) if gap for w, i in zip(words, own, strict=True) if i is None}
        parts = {w: LETTERS_AND_MARKS.fullmatch(w) for w in missing}
        runs = {p for m in parts.values() if m for p in (m[1].lower(), m[2]) if p}
        found = self._runs([r for r in runs if r not in known])
        found |= self._words([w for w in missing if not parts[w]])
        for word, match in parts.items():
            if match:
                head, tail = match[1].lower(), match[2]
                found[word] = (found.get(head) or known[head]) + (found[tail] if tail in found else known[tail])
        for words, own, gap in zip(split, ids, gaps, strict=True):
            if gap:
                own[:] = [found[w] if i is None else i for w, i in zip(words, own, strict=True)]
        known.update((w, i) for w, i in found.items() if len(w) <= LONGEST_KNOWN)
        return [b"".join(own) for own in ids]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, encoded, strict=True)}

    def _runs(self, runs: list[str]) -> dict[str, bytes]:
        """The same for runs of letters or marks. The last id of each run says
        so, and many runs can be tokenized as one text."""
        found = {}
        for first in range(0, len(runs), WORDS_AT_ONCE):
            some = runs[first : first + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            raw, start = ids.tobytes(), 0
            for run, end in zip(some, ends, strict=True):
                found[run], start = raw[start:end], end
        return found


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's :class:`WordIds` for a tokenizer file, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
