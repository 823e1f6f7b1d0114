"""Token counts by heap-and-linked-list byte-pair merging.

The vocabulary is a sentencepiece BPE model. A text becomes a chain of
symbols (one per code point); the adjacent pair whose merged piece has the
best rank is merged first, the leftmost among equals, until no pair is in the
vocabulary. Only the number of symbols left is kept: no ids are produced.

No piece of such a model crosses from a letter to a following word mark, so a
text is cut there and each distinct cut is merged once per Python worker. The
table of known cuts is bounded; a cut that is not in it is merged again.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"
CUT = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*")
KNOWN_CUTS = 800_000
LONGEST_KNOWN = 40


class MergeCounter:
    """Counts the tokens of texts as a sentencepiece BPE model splits them."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        special = {i for i in range(model.get_piece_size()) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = [i for i in range(model.get_piece_size()) if i not in special]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        # A piece that holds a word mark after another character would let a
        # merge cross a cut; then texts are merged whole.
        self.cuttable = not any(WORD_MARK in p.lstrip(WORD_MARK) for p in self.rank)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        marked = WORD_MARK + text.replace(" ", WORD_MARK)
        if not self.cuttable:
            return self.merge(marked)
        known, cuts = self.known, CUT.findall(marked)
        counts = list(map(known.get, cuts))
        if None in counts:
            for i, cut in enumerate(cuts):
                if counts[i] is None:
                    counts[i] = known.get(cut) or self.merge(cut)
                    if len(cut) <= LONGEST_KNOWN:
                        if len(known) >= KNOWN_CUTS:
                            known.clear()
                        known[cut] = counts[i]
        return sum(counts)

    def merge(self, text: str) -> int:
        """Tokens of ``text``: initial symbols minus merges, where a symbol
        outside the vocabulary counts as its UTF-8 bytes."""
        rank = self.rank
        if text in rank and len(text) == 1:
            return 1
        symbols = list(text)
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        heap = []
        for i in range(end - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in rank:
                heap.append((rank[pair], i, pair))
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if not symbols[i] or j >= end or symbols[i] + symbols[j] != pair:
                continue  # one of the two symbols was merged meanwhile
            symbols[i], symbols[j] = pair, ""
            merges += 1
            right = after[i] = after[j]
            if right < end:
                before[right] = i
                longer = pair + symbols[right]
                if longer in rank:
                    heapq.heappush(heap, (rank[longer], i, longer))
            left = before[i]
            if left >= 0:
                longer = symbols[left] + pair
                if longer in rank:
                    heapq.heappush(heap, (rank[longer], left, longer))
        unknown = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in rank)
        return end - merges + unknown


_counters: dict[str, MergeCounter] = {}


def counter(model_path: str) -> MergeCounter:
    """The worker's counter for a model file, loaded once per process."""
    if model_path not in _counters:
        _counters[model_path] = MergeCounter(model_path)
    return _counters[model_path]


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).

    ``model_path`` is read on every executor. A null text counts as empty (no
    tokens); null and repeated ids are kept as they are; an empty table gives
    an empty result; other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path).count
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), tokens], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
