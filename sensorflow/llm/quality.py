"""Score text quality with a generalised additive model that also knows pairs of features.

A text becomes a few plain measures, each cut into bins.  The model is one
lookup table for each measure and one for each of the most telling pairs, so a
score is a sum of table entries and can be read off the tables.  The tables
are learned by cyclic boosting: measure after measure, a shallow tree over the
bins moves the table a small step towards what the others leave unexplained.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound of the training sample.
SAMPLE_DOCS = 50_000
BINS = 32
PAIRS = 6
ROUNDS = 200
RATE = 0.1
# A leaf with little evidence stays near zero.
SHRINK = 1.0
# From this score on, a text counts as good.
LIKELY = 0.3

MEASURES = ["length", "symbols", "capitals", "digits", "stops", "blanks", "beyond_ascii", "entropy",
            "word_length", "distinct_words", "doubled_words", "repeated_lines"]

_CODES = np.arange(256)
_GROUPS = np.stack([
    np.isin(_CODES, list(b"!\"#$%&*+/<=>?@[\\]^_`{|}~")),
    (_CODES >= 65) & (_CODES <= 90),
    (_CODES >= 48) & (_CODES <= 57),
    np.isin(_CODES, list(b".,;:'()-")),
    np.isin(_CODES, list(b" \t\r\n")),
    _CODES >= 128,
]).astype(float)


def measures(text: str | None) -> list[float]:
    """The values of MEASURES for a whole text; null and empty texts have zeros."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(MEASURES)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = count[count > 0] / len(raw)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    n = max(len(words), 1)
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    # the longer a text, the fewer of its words are new: compare with what grows as slowly
    return [np.log(len(raw)), *(_GROUPS @ count / len(raw)), -(share * np.log2(share)).sum(), sum(map(len, words)) / n,
            len(set(words)) / n**0.8, doubled / n, 1 - len(set(lines)) / max(len(lines), 1)]


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; their sum is the log odds of a good text."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray  # (measures, bins)
    pairs: list[tuple[int, int]]
    double: np.ndarray  # (pairs, bins, bins)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of measures."""
        at = self.bins(values)
        odds = self.base + np.take_along_axis(self.single, at, axis=1).sum(axis=0)
        for (a, b), table in zip(self.pairs, self.double):
            odds += table[at[a], at[b]]
        return 1 / (1 + np.exp(-odds))

    def rate(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1; texts without words (and null) score 0."""
        model = self

        @F.pandas_udf("double")
        def rated(texts: pd.Series) -> pd.Series:
            values = np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))
            return pd.Series(model.score(values) * (values[:, MEASURES.index("word_length")] > 0))

        return rated(text)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """How much a leaf with gradient ``g`` and weight ``h`` explains."""
    return g * g / (h + SHRINK)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best place to part the bins on the last axis in two, and what both sides then explain."""
    left_g, left_h = g.cumsum(axis=-1), h.cumsum(axis=-1)
    gain = _gain(left_g, left_h) + _gain(left_g[..., -1:] - left_g, left_h[..., -1:] - left_h)
    at = gain.argmax(axis=-1)
    return at, np.take_along_axis(gain, at[..., None], axis=-1)[..., 0]


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return float(g.sum() / (h.sum() + SHRINK))


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values of a tree of depth two over the bins of one measure."""
    out = np.zeros(len(g))
    middle = int(_cut(g, h)[0]) + 1
    for side in (slice(0, middle), slice(middle, len(g))):
        if side.start < side.stop:
            at = side.start + int(_cut(g[side], h[side])[0]) + 1
            for leaf in (slice(side.start, at), slice(at, side.stop)):
                out[leaf] = _leaf(g[leaf], h[leaf])
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of a tree that parts one measure and then, on either side, the other; and what it explains."""
    best, out = -1.0, np.zeros(g.shape)
    for turn in (False, True):
        a, b = (g.T, h.T) if turn else (g, h)
        top_g, top_h = a.cumsum(axis=0), b.cumsum(axis=0)
        (top, top_gain), (low, low_gain) = _cut(top_g, top_h), _cut(top_g[-1] - top_g, top_h[-1] - top_h)
        at = int((top_gain + low_gain).argmax())
        if top_gain[at] + low_gain[at] > best:
            best, out = float(top_gain[at] + low_gain[at]), np.zeros(g.shape)
            view = out.T if turn else out
            for rows, k in ((slice(0, at + 1), top[at] + 1), (slice(at + 1, len(a)), low[at] + 1)):
                for columns in (slice(0, k), slice(k, a.shape[1])):
                    view[rows, columns] = _leaf(a[rows, columns], b[rows, columns])
    return out, best


def train(values: np.ndarray, good: np.ndarray, bins: int = BINS, pairs: int = PAIRS, rounds: int = ROUNDS) -> AdditiveModel:
    """Fit the tables to rows of measures with labels 0 and 1; the same rows give the same model."""
    chance = (good.sum() + 1) / (len(good) + 2)
    edges = [np.unique(np.quantile(v, np.arange(1, bins) / bins)) if len(v) else v for v in values.T]
    model = AdditiveModel(edges, float(np.log(chance / (1 - chance))), np.zeros((values.shape[1], bins)), [], np.zeros((0, bins, bins)))
    at = model.bins(values)
    odds = np.full(len(good), model.base)

    def boost(tables: np.ndarray, slots: list[np.ndarray], grow: Callable) -> None:
        for _ in range(rounds):
            for table, slot in zip(tables, slots):
                step = RATE * grow(*leftover(slot, table.shape))
                table += step
                odds[:] += step.ravel()[slot]

    def leftover(slot: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return tuple(np.bincount(slot, w, int(np.prod(shape))).reshape(shape) for w in (good - p, p * (1 - p)))

    boost(model.single, list(at), _tree)
    grid = (bins, bins)
    slots = {(a, b): at[a] * bins + at[b] for a, b in combinations(range(len(at)), 2)}
    told = {pair: _pair_tree(*leftover(slot, grid))[1] for pair, slot in slots.items()}
    model.pairs = sorted(told, key=lambda pair: (-told[pair], pair))[:pairs]
    model.double = np.zeros((len(model.pairs), *grid))
    boost(model.double, [slots[pair] for pair in model.pairs], lambda g, h: _pair_tree(g, h)[0])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> AdditiveModel:
    """Train on about ``sample_docs`` of the documents (doc_id, text) that ``labels`` (doc_id, quality) covers.

    The labels are drawn by a hash of doc_id, so their number is bounded and
    they can go to where the texts lie; only measures reach the driver.  Null
    labels teach nothing, any quality above 0 is good, and a repeated label
    counts again.  Without labels every text with words scores one half.
    """
    labels = labels.where("quality is not null and doc_id is not null")
    share = min(1.0, sample_docs / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        "doc_id", (F.col("quality") > 0).cast("int").alias("good"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts])

    rows = sorted(map(tuple, docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "good", measured("text").alias("m")).collect()))
    return train(np.array([m for _, m in rows]).reshape(-1, len(MEASURES)), np.array([g for g, _ in rows], float))
