"""Tell the language of a text with a bidirectional gated recurrent network over its bytes.

Two networks read each stretch of bytes, one from either end.  From both
states every position gets a probability for each language; a document's are
the mean over all its positions.  The network is small enough to be trained on
the Spark driver, by backpropagation through time, from a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
UNITS = 8
STRETCH = 96
# Bounds of the training sample: documents per language, and stretches from each.
SAMPLE_DOCS = 400
SAMPLE_STRETCHES = 4
PAD = 256

PREDICTED = "struct<lang:string, score:double>"


@dataclass
class Network:
    """Weights of both directions (first axis) and of the output layer."""

    inputs: np.ndarray  # (2, 3, 257, units): what a byte adds to update gate, reset gate and candidate
    states: np.ndarray  # (2, 3, units, units)
    outputs: np.ndarray  # (2, units, languages)
    bias: np.ndarray  # (languages,)

    @staticmethod
    def new(languages: int, units: int, rng: np.random.Generator) -> Network:
        def draw(scale: float, *shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        net = Network(draw(0.3, 2, 3, 257, units), draw(0.3, 2, 3, units, units), draw(0.3, 2, units, languages),
                      np.zeros(languages, np.float32))
        net.inputs[:, 0, PAD] = -1e4  # padding closes the update gate, so a state passes it unchanged
        return net

    def read(self, codes: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States after each byte, (steps, stretches, units); way 1 reads from the end.

        A gate is its input plus a half, held between 0 and 1.
        """
        table, u = self.inputs[way].copy(), self.states[way]
        table[:2] += 0.5
        out = np.empty((*codes.shape, u.shape[1]), np.float32)
        h = np.zeros(out.shape[1:], np.float32)
        for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
            z, r, new = (table[k].take(codes[t], axis=0) for k in range(3))
            z += h @ u[0]
            np.minimum(np.maximum(z, 0, out=z), 1, out=z)
            r += h @ u[1]
            np.minimum(np.maximum(r, 0, out=r), 1, out=r)
            new += (r * h) @ u[2]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h, z, r, new))
            step = new - h
            step *= z
            h = np.add(h, step, out=out[t])
        return out

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at each position, (steps, stretches, languages)."""
        n, languages = self.outputs.shape[1:]
        score = self.read(codes, 0).reshape(-1, n) @ self.outputs[0]
        score += self.read(codes, 1).reshape(-1, n) @ self.outputs[1]
        score += self.bias
        np.exp(np.clip(score, -40, 40, out=score), out=score)
        score /= score @ np.ones((languages, 1), np.float32)
        return score.reshape(*codes.shape, languages)


def _gradients(net: Network, codes: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    kept: list[list] = [[], []]
    states = [net.read(codes, way, kept[way]) for way in (0, 1)]
    score = states[0] @ net.outputs[0] + states[1] @ net.outputs[1] + net.bias
    p = np.exp(score - score.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    p[:, np.arange(len(label)), label] -= 1
    real = (codes != PAD)[:, :, None]
    d_score = p * (real / np.float32(real.sum()))
    d_inputs, d_states = np.zeros_like(net.inputs), np.zeros_like(net.states)
    d_outputs = np.stack([np.tensordot(states[way], d_score, ((0, 1), (0, 1))) for way in (0, 1)])
    for way in (0, 1):
        into, u = d_score @ net.outputs[way].T, net.states[way]
        dh = np.zeros_like(into[0])
        for t, h, z, r, new in reversed(kept[way]):
            dh = dh + into[t]
            d_new = dh * z * (1 - new * new)
            d_rh = d_new @ u[2].T
            d_z = dh * (new - h) * ((z > 0) & (z < 1))
            d_r = d_rh * h * ((r > 0) & (r < 1))
            byte = np.zeros((257, len(h)), np.float32)  # one-hot: adds up rows of the same byte
            byte[codes[t], np.arange(len(h))] = 1
            for k, (d, state) in enumerate(((d_z, h), (d_r, h), (d_new, r * h))):
                d_inputs[way, k] += byte @ d
                d_states[way, k] += state.T @ d
            dh = dh * (1 - z) + d_rh * r + d_z @ u[0].T + d_r @ u[1].T
    return [d_inputs, d_states, d_outputs, d_score.sum(axis=(0, 1))]


def stretches(text: bytes, width: int = STRETCH) -> np.ndarray:
    """A text's bytes as rows of ``width``, the last one padded."""
    codes = np.full(-(-len(text) // width) * width, PAD, np.int16)
    codes[:len(text)] = np.frombuffer(text, np.uint8)
    return codes.reshape(-1, width)


def train(texts: list[str], labels: list[int], languages: int, units: int = UNITS, steps: int = 400,
          batch: int = 96, seed: int = 5) -> Network:
    """Fit a network with Adam on random stretches of ``texts``; the same sample gives the same network."""
    rng = np.random.default_rng(seed)
    rows, marks = [], []
    for text, label in zip(texts, labels):
        own = stretches(text.encode("utf-8", "replace"))
        own = own[rng.permutation(len(own))[:SAMPLE_STRETCHES]]
        rows.append(own)
        marks.append(np.full(len(own), label))
    codes, label = np.concatenate(rows).astype(np.int64), np.concatenate(marks)
    net = Network.new(languages, units, rng)
    weights = [net.inputs, net.states, net.outputs, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.bincount(label, minlength=languages)[label]
    chance = (1 / share) / (1 / share).sum()  # each language as often as any other
    for step in range(1, steps + 1):
        pick = rng.choice(len(codes), batch, p=chance)
        rate = 0.01 * min(1, 2 * (1 - (step - 1) / steps))
        for w, g, m, s in zip(weights, _gradients(net, codes[pick].T, label[pick]), mean, square):
            g = np.clip(g, -0.5, 0.5)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def _pooled(net: Network, texts: list[str], together: int = 1024) -> np.ndarray:
    """Mean probabilities over all bytes of each text, (texts, languages)."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    total = np.zeros((len(raw), len(net.bias)))
    codes, owner, held = [], [], 0

    def flush() -> None:
        rows, own = np.concatenate(codes), np.concatenate(owner)
        for at in range(0, len(rows), together):
            part = np.ascontiguousarray(rows[at:at + together].T)
            p = net.probabilities(part)
            np.add.at(total, own[at:at + together], np.einsum("tbl,tb->bl", p, (part != PAD).astype(np.float32)))

    for i, text in enumerate(raw):
        codes.append(stretches(text))
        owner.append(np.full(len(codes[-1]), i))
        held += len(codes[-1])
        if held >= 8 * together:
            flush()
            codes, owner, held = [], [], 0
    if held:
        flush()
    return total / np.maximum(1, [[len(t)] for t in raw])


@dataclass
class LanguageModel:
    """A trained network and the names of its languages."""

    net: Network
    languages: list[str]

    def predict(self, text: Column) -> Column:
        """struct<lang, score> of a text column; ``und`` with score 0 for texts that are null or without a letter."""
        model = self

        @F.pandas_udf(PREDICTED)
        def named(texts: pd.Series) -> pd.DataFrame:
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            has = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], bool)
            if has.any():
                p = _pooled(model.net, list(texts[has]))
                langs[has] = np.array(model.languages, object)[p.argmax(axis=1)]
                scores[has] = p.max(axis=1).clip(0, 1)
            return pd.DataFrame({"lang": langs, "score": scores})

        return named(text)


def fit(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> LanguageModel:
    """Train on about ``docs_per_language`` rows (doc_id, text, lang) of each language.

    Rows are sampled by a hash of doc_id.  Null languages and letterless texts
    teach nothing; every other language is learned.  Without any labelled text
    every prediction is ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel(Network.new(1, UNITS, np.random.default_rng(0)), [UNKNOWN])
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, docs_per_language / r["count"]))))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    # 2,000 characters from anywhere in the text are enough for its stretches
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 2000, F.lit(1))).cast("int") + 1
    rows = labelled.where(drawn).select("lang", "doc_id", F.substring("text", at, F.lit(2000)).alias("text")).collect()
    rows = sorted((r for r in rows if any(map(str.isalpha, r["text"]))), key=lambda r: (r["lang"], str(r["doc_id"]), r["text"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel(Network.new(1, UNITS, np.random.default_rng(0)), [UNKNOWN])
    net = train([r["text"] for r in rows], [languages.index(r["lang"]) for r in rows], len(languages))
    return LanguageModel(net, languages)
