"""Draw documents that resemble a target corpus, by hashed word runs.

Every run of one to three words falls into a bucket by its CRC-32.  A bucket
counts for a document as much as it is more frequent in the target than in the
corpus; random noise on the sum turns the highest scores into a weighted draw
without replacement.

No run is ever built as a string.  An Aho-Corasick automaton knows each
distinct word of a stretch of text between its delimiters, together with the
word's checksum and length.  One scan gives these payloads in text order, and
the checksum of a run follows from those of its words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

BUCKETS = 10_000
RUN = 3
# Share of the long enough documents that is drawn, and the words that make a document long enough.
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
# Bytes of text behind one automaton (a longer text has one of its own), and the longest word that it spells out.
STRETCH = 4_000_000
LONGEST = 200

# Digits, small letters and all bytes beyond ASCII stand for themselves, capitals become small, the rest parts words.
_CLEAN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_STAND_IN, _END = b"\1", b"\2"  # these bytes are in no cleaned text

WEIGHED = "struct<n_words:bigint, n_features:bigint, weight:bigint>"


def _zero_bytes() -> np.ndarray:
    """What 1, 2, 4, ... further zero bytes make of a CRC-32, by each of its four bytes: (powers, 4, 256)."""
    once = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        once = (once >> 1) ^ (once & 1) * np.uint32(0xEDB88320)  # the reversed polynomial of CRC-32
    steps = [once]
    while len(steps) < 32:
        steps.append(_moved(steps[-1], steps[-1]))
    return np.stack(steps)


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZERO_BYTES = _zero_bytes()


def joined(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from those of both parts and the byte length of the right one."""
    for k in range(int(length.max(initial=0)).bit_length()):
        left = np.where(length >> k & 1, _moved(_ZERO_BYTES[k], left), left)
    return left ^ right


def clean(text: str | None) -> bytes:
    """The words of a text in small letters, parted by spaces (null: none)."""
    return (text or "").encode("utf-8", "replace").translate(_CLEAN)


class Words:
    """The distinct words of some cleaned texts as an automaton, and their payloads."""

    def __init__(self, texts: list[bytes]) -> None:
        split = [t.split() for t in texts]
        names = {_END: _END}
        for k, own in enumerate(split):
            new = {w: w for w in own}
            if long := [w for w in new if len(w) > LONGEST]:  # a short name keeps them out of the automaton
                new.update((w, names.get(w, b"%b%d.%d" % (_STAND_IN, k, i))) for i, w in enumerate(long))
                texts[k] = b" ".join(map(new.__getitem__, own))
            names.update(new)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, name in enumerate(names.values()):
            self.automaton.add_word(f" {name.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        self.text = b" " + b"".join(t + b" " + _END + b" " for t in texts)
        self.crc = np.array([zlib.crc32(w) for w in names], np.uint32)
        self.crc_after_space = np.array([zlib.crc32(b" " + w) for w in names], np.uint32)
        self.length = np.array([len(w) + 1 for w in names], np.int64)

    def scan(self) -> np.ndarray:
        """Number of each word in text order; 0 ends a text."""
        return np.fromiter((i for _, i in self.automaton.iter(self.text.decode("latin-1"))), np.int64)


def runs(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, text numbers) of all single words of ``texts``, then of all pairs, then of all triples."""
    words = Words(texts)
    found = words.scan()
    inside = found > 0
    owner = np.cumsum(~inside)
    crc, last = words.crc[found], words.crc_after_space[found]
    length, within = words.length[found], inside
    for n in range(RUN):
        if n:
            within = within[:-1] & inside[n:]
            crc = joined(crc[:-1], last[n:], length[n:])
        yield (crc[within] % buckets).astype(np.int64), owner[:len(crc)][within]


def _stretches(texts: pd.Series) -> Iterator[list[bytes]]:
    """Cleaned texts in groups of about STRETCH bytes."""
    group, size = [], 0
    for text in map(clean, texts):
        group.append(text)
        size += len(text)
        if size >= STRETCH:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket; each task adds up its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in _stretches(batch["text"]):
                for bucket, _ in runs(group, buckets):
                    n += np.bincount(bucket, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    total = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares in target and corpus, every count raised by one, rounded down."""
    s, t, size = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(text: Column, gain: np.ndarray) -> Column:
    """struct<n_words, n_features, weight> of a text column: its words, its word runs and the sum of their gains."""

    @F.pandas_udf(WEIGHED)
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = [np.zeros((0, 3), np.int64)]
        for group in _stretches(texts):
            out = np.zeros((len(group), 3), np.int64)
            for n, (bucket, owner) in enumerate(runs(group, len(gain))):
                count = np.bincount(owner, minlength=len(group))
                if n == 0:
                    out[:, 0] = count
                out[:, 1] += count
                out[:, 2] += np.bincount(owner, gain[bucket], len(group)).astype(np.int64)
            parts.append(out)
        return pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    return weigh(text)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel variable that depends on the id and the seed alone, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
               seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and, if it is drawn, its rank.

    ``docs`` has doc_id and text, ``target`` has text.  Of the documents with
    at least ``least_words`` words, ``percent`` of a hundred are drawn (rounded
    down): the highest scores, ties to the smaller id.

    - Null, empty and wordless texts have weight 0 and are never drawn.
    - A null id takes part as the empty string and ranks before all others of
      its score.  Repeated rows are documents of their own with equal scores.
    - Other columns are ignored.  An empty target is as good as any other:
      only the corpus decides then.  Without documents the result is empty.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = staged(docs.select("doc_id", weighed(F.col("text"), gain).alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("w.n_words") >= least_words).alias("long")), "resampling-scores")
    # a global order without a task that sees all rows: number the rows within the parts of a sorted table
    at = F.monotonically_increasing_id()  # the part in the high bits, the row in the low 33
    parts = staged(scored.orderBy(F.desc("long"), F.desc("score"), "doc_id").select(
        "*", F.shiftright(at, 33).alias("part"), at.bitwiseAND(2**33 - 1).alias("row")), "resampling-order")
    sizes = sorted(parts.groupBy("part").agg(F.count("*"), F.count_if("long")).collect())  # one row for each part
    before = dict(zip((p for p, _, _ in sizes), accumulate((n for _, n, _ in sizes), initial=0)))
    drawn = percent * sum(n for _, _, n in sizes) // 100
    starts = docs.sparkSession.createDataFrame(list(before.items()), "part bigint, start bigint")
    rank = F.col("start") + F.col("row") + 1
    return parts.join(F.broadcast(starts), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that importance() draws, with their own columns; rows that share an id come together."""
    drawn = importance(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")
