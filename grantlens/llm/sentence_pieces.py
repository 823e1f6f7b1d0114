"""Offset-preserving encoding with a sentencepiece BPE model, and decoding.

A text is normalised through the model's character map (:mod:`.char_map`), which
records where every character came from, and then merged pair by pair, best rank
first, leftmost among equals. Each piece's place in the normalised text gives the
bytes of the original that it stands for.

Where no piece of the model spans a word mark, or a change between letters and
other characters, texts are cut there, and the pieces of distinct cuts are kept in
a bounded table.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.char_map import WORD_MARK, Normalizer

#: Word characters but for digits; superscripts count as digits here.
LETTER, OTHER = r"[^\W\d_²³¹]", rf"(?:[^\w{WORD_MARK}]|[\d_²³¹])"
#: Ways to cut a normalised text, finest first; a cut starts with its word marks.
CUTS = [
    re.compile(rf"{WORD_MARK}*{LETTER}+|{WORD_MARK}*{OTHER}+|{WORD_MARK}+"),
    re.compile(rf"{WORD_MARK}+[^{WORD_MARK}]*|[^{WORD_MARK}]+"),
    re.compile(r"(?s).+"),
]
KNOWN_CUTS = 400_000
LONGEST_KNOWN = 40
TOKENS_AT_ONCE = 2_000_000
NEVER = float("inf")
UNKNOWN_TEXT = " ⁇ "

# Every byte that is not part of a character becomes a mark of its own.
codecs.register_error("one_mark_a_byte", lambda error: ("�", error.start + 1))


class PieceCoder:
    """Encodes and decodes texts as the sentencepiece library does."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(SentencePieceProcessor(model_file=model_path).serialized_model_proto())
        kinds = ModelProto.SentencePiece
        trainer = model.trainer_spec
        own = any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or own:
            raise ValueError(f"{model_path} is not a BPE model with byte fallback and without symbols of its own")
        self.normalize = Normalizer(model.normalizer_spec)
        self.id_of = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.packed = {piece: array("i", (i, len(piece))).tobytes() for piece, i in self.id_of.items()}
        self.rank = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.byte_of = {i: int(p.piece[3:5], 16) for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.byte_id = {b: i for i, b in self.byte_of.items()}
        self.text_of = [p.piece.replace(WORD_MARK, " ") for p in model.pieces]
        for i, piece in enumerate(model.pieces):
            if piece.type in (kinds.CONTROL, kinds.UNKNOWN):
                self.text_of[i] = UNKNOWN_TEXT if piece.type == kinds.UNKNOWN else ""
        self.normal_ids = set(self.id_of.values())
        self.plain_from = max([i for i, p in enumerate(model.pieces) if p.type != kinds.NORMAL], default=-1) + 1
        self.drops_space = model.normalizer_spec.add_dummy_prefix or model.normalizer_spec.remove_extra_whitespaces
        self.drops_spaces = model.normalizer_spec.remove_extra_whitespaces
        self.cuts = next(c for c in CUTS if all(c.fullmatch(p) for p in self.rank)).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``text`` and the first byte and end of each in its UTF-8
        form. A character outside the vocabulary is spelled in bytes, the last of
        which stands for all of it."""
        marked, origin = self.normalize(text)
        cuts = self.cuts(marked)
        pieces = list(map(self.known.get, cuts))
        if None in pieces:
            for i in [i for i, piece in enumerate(pieces) if piece is None]:
                pieces[i] = self._remembered(cuts[i])
        ids, lengths = np.frombuffer(b"".join(pieces), np.int32).reshape(-1, 2).T
        ends = np.cumsum(lengths, dtype=np.int32)
        return ids, origin[ends - lengths], origin[ends]

    def _remembered(self, cut: str) -> bytes:
        """The pieces of a cut that is not in the newer of the two tables. When that
        is full it becomes the older one, so frequent words are never forgotten."""
        found = self.known.get(cut) or self.older.pop(cut, None) or self._merged(cut)
        if len(cut) <= LONGEST_KNOWN:
            if len(self.known) >= KNOWN_CUTS:
                self.known, self.older = {}, self.known
            self.known[cut] = found
        return found

    def _merged(self, text: str) -> bytes:
        """The ids of ``text``, each followed by the number of characters that it
        stands for."""
        symbols = self._merged_short(text) if len(text) <= LONGEST_KNOWN else self._merged_long(text)
        known = list(map(self.packed.get, symbols))
        if None in known:
            known = [found or self._spelled(symbol) for symbol, found in zip(symbols, known, strict=True)]
        return b"".join(known)

    def _spelled(self, symbol: str) -> bytes:
        """The bytes of a character outside the vocabulary."""
        found = array("i")
        for byte in symbol.encode():
            found.extend((self.byte_id[byte], 0))
        found[-1] = 1
        return found.tobytes()

    def _merged_short(self, text: str) -> list[str]:
        """The pieces of a word: its pairs are few enough to look through."""
        rank, symbols = self.rank.get, list(text)
        ranks = list(map(rank, map(add, text, text[1:]), repeat(NEVER)))
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(pair + symbols[i + 1], NEVER)
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + pair, NEVER)
        return symbols

    def _merged_long(self, text: str) -> list[str]:
        """The pieces of a text of any length, by a heap of pairs."""
        rank, symbols = self.rank, list(text)
        size = len(symbols)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            pair = symbols[left] + symbols[right]
            if pair in rank:
                heapq.heappush(waiting, (rank[pair], left, pair))

        for i in range(size - 1):
            offer(i, i + 1)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = following[left]
            if not symbols[left] or right >= size or symbols[left] + symbols[right] != pair:
                continue  # a neighbour was merged meanwhile
            symbols[left], symbols[right] = pair, ""
            following[left] = following[right]
            if following[left] < size:
                previous[following[left]] = left
                offer(left, following[left])
            if previous[left] >= 0:
                offer(previous[left], left)
        return [s for s in symbols if s]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Bytes that form no character become marks."""
        listed = ids.tolist()
        if listed and ids.min() >= self.plain_from and not self.drops_spaces:
            text = "".join(map(self.text_of.__getitem__, listed))
            return text[1:] if self.drops_space and text[0] == " " else text
        out, held, at_start = [], bytearray(), self.drops_space
        for i in listed:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(held.decode(errors="one_mark_a_byte"))
                held.clear()
                at_start = False
            piece = self.text_of[i]
            if at_start and piece and i in self.normal_ids:
                if piece[0] == " ":
                    piece = piece[1:]
                    at_start = self.drops_spaces and not piece
                else:
                    at_start = False
            elif piece:
                at_start = False
            out.append(piece)
        out.append(held.decode(errors="one_mark_a_byte"))
        return "".join(out)


_coders: dict[str, PieceCoder] = {}


def coder(model_path: str) -> PieceCoder:
    """The worker's coder for a model file, loaded once per process."""
    if model_path not in _coders:
        _coders[model_path] = PieceCoder(model_path)
    return _coders[model_path]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``ids``, ``starts`` and ``ends`` (the
    bytes of the text that each id stands for) and ``decoded``, the text that the
    ids give.

    ``model_path`` is read on every executor. A null text counts as empty and has
    no ids; null and repeated ids are kept as they are; texts of any length are
    encoded whole; an empty table gives an empty result; other columns of
    ``docs`` are not read.
    """

    def batch_of(rows: list[tuple], keys: pa.Array) -> pa.RecordBatch:
        bounds = pa.array(np.cumsum([0, *[len(r[0]) for r in rows]]), pa.int32())
        lists = [
            pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([r[i] for r in rows]).astype(np.int32, copy=False))) for i in range(3)
        ]
        return pa.RecordBatch.from_arrays([keys, *lists, pa.array([r[3] for r in rows], pa.string())], ["id", "ids", "starts", "ends", "decoded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model_path)
        for batch in batches:
            rows, first, held = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids, starts, ends = own.encode(text.as_py())
                rows.append((ids, starts, ends, own.decode(ids)))
                held += len(ids)
                if held > TOKENS_AT_ONCE or i == batch.num_rows - 1:
                    yield batch_of(rows, batch.column(0).slice(first, len(rows)))
                    rows, first, held = [], i + 1, 0

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(run, f"id {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_col)
