"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search.  Every entry knows all others
in order of their distance from it.  A search walks the list of the best entry
so far, jumps to the list of any better one, computes no distance twice, and
ends where the list is beyond twice the current distance: by the triangle
inequality nothing nearer can follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are kept as whole multiples of one part in SCALE.
SCALE = 1024
# Vectors searched for side by side.
TOGETHER = 4096


@dataclass
class Codebook:
    """The entries for one part of the vectors, with the neighbours of each by distance."""

    entries: np.ndarray  # (entries, width), whole numbers as doubles
    near: np.ndarray = field(init=False)  # (entries, entries): numbers of the entries, nearest first
    apart: np.ndarray = field(init=False)  # (entries, entries): their squared distances

    def __post_init__(self) -> None:
        between = np.stack([np.square(self.entries - e).sum(axis=1) for e in self.entries])
        self.near = np.argsort(between, axis=1, kind="stable")
        self.apart = np.take_along_axis(between, self.near, axis=1)

    def search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, the lower number if several are, and its squared distance."""
        found, cost = [np.zeros(0, np.int64)], [np.zeros(0)]
        for at in range(0, len(parts), TOGETHER):
            best, least = self._walk(parts[at:at + TOGETHER])
            found.append(best)
            cost.append(least)
        return np.concatenate(found), np.concatenate(cost)

    def _walk(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        best, place = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        least = np.square(parts - self.entries[0]).sum(axis=1)
        marked = np.zeros((len(parts), size), bool)
        marked[:, 0] = True
        live = np.arange(len(parts))
        while len(live):
            mine, k = best[live], place[live]
            # an entry at exactly twice the distance may still tie
            on = (k < size) & (self.apart[mine, np.minimum(k, size - 1)] <= 4 * least[live])
            live, other = live[on], self.near[mine[on], k[on]]
            place[live] += 1
            new = ~marked[live, other]
            who, other = live[new], other[new]
            marked[who, other] = True
            gap = parts[who] - self.entries[other]
            gap = np.einsum("ij,ij->i", gap, gap)
            better = (gap < least[who]) | (gap == least[who]) & (other < best[who])
            who = who[better]
            best[who], least[who], place[who] = other[better], gap[better], 0
        return best, least


@dataclass
class Codebooks:
    """One codebook for each part of the vectors."""

    books: list[Codebook]
    width: int

    def sha256(self) -> str:
        """Digest of all entries as decimal text, by part, entry and position."""
        numbers = (str(int(x)) for book in self.books for x in book.entries.ravel())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()

    def vectors(self, code: Column) -> Column:
        """The vectors that codes stand for: the nearest that the codebooks can say."""
        books, width = self.books, self.width

        @F.pandas_udf("array<double>")
        def restored(codes: pd.Series) -> pd.Series:
            return pd.Series([None if c is None else np.concatenate(
                [book.entries[i] for book, i in zip(books, bytes.fromhex(c))]) / SCALE for c in codes])

        return restored(code)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite)


def _cut(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Components in whole steps, (parts, vectors, width); shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    full = np.zeros((len(vectors), parts * width))
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    full[np.arange(parts * width) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(full * SCALE).reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _totals(vectors: DataFrame, model: Codebooks) -> np.ndarray:
    """(parts, entries, width + 1): sums of the parts nearest to each entry, and last their number."""
    shape = (len(model.books), len(model.books[0].entries), model.width + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for own, book, part in zip(total, model.books, _cut(batch.column("embedding"), shape[0], model.width)):
                found, _ = book.search(part)
                np.add.at(own, found, np.column_stack([part, np.ones(len(part))]).astype(np.int64))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot])], ["slot", "total"])

    sums = vectors.select("embedding").mapInArrow(add_up, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total"))
    total = np.zeros(shape, np.int64)
    for slot, value in sums.collect():  # at most one row for each number in the codebooks
        total.flat[slot] = value
    return total


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the column ``embedding``, refined by ``rounds`` passes over all vectors.

    They start from the ``entries`` smallest vec_ids (at most 256; fewer if
    there are fewer vectors).  A pass assigns every part to its nearest entry
    and moves each entry to the mean of its parts, rounded down.
    """
    vectors = _usable(vectors)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    model = Codebooks([Codebook(e) for e in _cut(first.column(0), parts, width)] if len(first) else [], width)
    for _ in range(rounds if model.books else 0):
        for k, own in enumerate(_totals(vectors, model)):
            count = own[:, -1:]
            moved = np.where(count > 0, own[:, :-1] // np.maximum(count, 1), model.books[k].entries)
            model.books[k] = Codebook(moved.astype(float))
    return model


def encode(vectors: DataFrame, model: Codebooks) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error (squared distance in whole steps) of each vector."""
    rows = _usable(vectors).select("vec_id", "label", "embedding")
    schema = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).schema

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _cut(batch.column("embedding"), len(model.books), model.width)
            found, error = zip(*(book.search(part) for book, part in zip(model.books, parts)))
            codes = np.stack(found, axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([codes[i:i + step] for i in range(0, len(codes), step)], pa.string()),
                 pa.array(np.sum(error, axis=0).astype(np.int64))], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(name, schema)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Fit codebooks on ``vectors`` (vec_id, embedding, label) and encode them all.

    One row per vector: vec_id, code, error, label_error (the sum over all
    vectors of the same label, null being one) and codebooks_sha256.

    - Vectors that are null or hold a null or non-finite component are left out.
    - Shorter vectors count as filled up with zeros, an empty one as all zeros.
    - Repeated rows are coded alike; a null vec_id comes last when the first entries are chosen.
    - Other columns are ignored.  Without usable vectors the result is empty.
    - Errors are exact below 2**53, that is for components up to about 10,000.
    """
    model = fit(vectors, parts, entries, rounds)
    coded = staged(encode(vectors, model), "vector-codes")
    # written before the join, so that Spark can split the rows of a frequent label
    sums = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-label-errors")
    same = coded["label"].eqNullSafe(sums["label"])
    return coded.join(sums, same).select("vec_id", "code", "error", "label_error", F.lit(model.sha256()).alias("codebooks_sha256"))
