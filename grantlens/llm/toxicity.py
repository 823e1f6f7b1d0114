"""Toxicity scores by non-negative positive-unlabelled learning.

A linear model over the words of a text and their stems is trained from texts known to be
toxic and texts of unknown kind, of which a known share (the class prior) is
toxic. The risk of calling an unknown text toxic is corrected by what its
toxic share contributes; where that estimate would fall below zero, a sign of
overfitting, the step is taken the other way.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: At most so many toxic and unlabelled texts are learned from.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 2000, 6000
#: A feature counts if this many toxic texts and this share of them have it,
#: and if it is at least so many times as common there as elsewhere.
LEAST_TEXTS, LEAST_SHARE, LEAST_LIFT = 3, 0.01, 2.0
STEM_LENGTHS = (4, 5, 6, 7)
STEPS = 400
KNOWN_WORDS = 500_000
#: What most words have of the model's features; one object for all of them.
NOTHING: frozenset[str] = frozenset()


def features(word: str) -> set[str]:
    """The word itself and its stems, marked by a hyphen: inflected and
    compound forms share them."""
    return {word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) >= n)}


def text_features(text: str) -> set[str]:
    return set().union(*map(features, set(WORD.findall(text.lower()))))


@dataclass(frozen=True)
class ToxicityModel:
    """Log odds: ``bias`` plus the ``weights`` of the features of a text."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        known: dict[str, set[str] | frozenset[str]] = {}
        for text in texts:
            found: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                own = known.get(word)
                if own is None:
                    own = known[word] = features(word) & self.weights.keys() or NOTHING
                if own:
                    found |= own
            if len(known) > KNOWN_WORDS:
                known.clear()
            odds = self.bias + sum(self.weights[f] for f in sorted(found))
            yield 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0)))


def fit_toxicity(toxic: Sequence[str], unlabelled: Sequence[str], prior: float, decay: float = 3e-4) -> ToxicityModel:
    """Train from ``toxic`` and ``unlabelled`` texts; ``prior`` is the toxic
    share of the latter. Without toxic texts every text scores ``prior``."""
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel({}, bias)
    counts = Counter(f for text in toxic for f in text_features(text))
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    numbers = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= least))}
    in_toxic = np.array([counts[f] for f in numbers])
    del counts
    # Of each text only the numbers of features that may count are kept.
    texts = [np.sort(np.array([numbers[f] for f in text_features(t) & numbers.keys()], np.int32)) for t in (*toxic, *unlabelled)]
    anywhere = np.bincount(np.concatenate(texts[len(toxic) :]), minlength=len(numbers))
    lift = (in_toxic / len(toxic)) / ((anywhere + 1) / (len(unlabelled) + 1))
    vocabulary = [f for f, x in zip(numbers, lift, strict=True) if x >= LEAST_LIFT]
    if not vocabulary:
        return ToxicityModel({}, bias)
    place = np.where(lift >= LEAST_LIFT, np.cumsum(lift >= LEAST_LIFT) - 1, -1)
    columns = place[np.concatenate(texts)]
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])[columns >= 0]
    columns = columns[columns >= 0]
    is_toxic = np.arange(len(texts)) < len(toxic)
    each = np.where(is_toxic, prior / len(toxic), 1 / len(unlabelled))

    state = np.zeros(len(vocabulary) + 1)
    state[-1] = bias
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        odds = np.bincount(rows, state[:-1][columns], minlength=len(texts)) + state[-1]
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if_clean = -np.log(np.maximum(1 - p, 1e-12))  # the loss of calling a text toxic if it is not
        negative_risk = (each * if_clean)[~is_toxic].sum() - (each * if_clean)[is_toxic].sum()
        clean_slope = np.where(is_toxic, -each * p, each * p)
        slope = clean_slope + np.where(is_toxic, each * (p - 1), 0) if negative_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], minlength=len(vocabulary)), slope.sum())
        gradient[:-1] += decay * state[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        state -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(state[i]) for i, f in enumerate(vocabulary)}, float(state[-1]))


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Held-out ids take no part. Up to :data:`TOXIC_SAMPLE` texts labelled 1 and
    :data:`UNLABELLED_SAMPLE` texts, their labels unseen, are picked by a hash
    of the id and brought to the driver. The prior is the share of labels that
    are 1. Rows with a null id, text or label are not learned from.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0]
    order = F.xxhash64("doc_id")
    all_ids = docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id")

    def texts(ids: DataFrame, most: int) -> list[str]:
        chosen = ids.select("doc_id").orderBy(order).limit(most).distinct()
        found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
        return [r["text"] for r in found.where("text is not null").orderBy("doc_id", "text").collect()]

    toxic = texts(known.where("toxic = 1 and doc_id is not null"), TOXIC_SAMPLE)
    return fit_toxicity(toxic, texts(all_ids, UNLABELLED_SAMPLE), prior or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for every whole text; a null text
    counts as empty. A column already named ``score`` is replaced."""
    keep = [c for c in docs.columns if c != "score"]
    rows = docs.select(*keep, F.col(text_col).alias("score"))
    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(text.as_py() for text in batch.column(len(keep))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], batch.schema.names)

    return rows.mapInArrow(run, schema)
