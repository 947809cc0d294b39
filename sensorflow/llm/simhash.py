"""Group near-copies by 64-bit SimHash fingerprints that differ in few bits.

Pairs are found without comparing all fingerprints.  Two fingerprints that
differ in at most three bits agree on all but three of any set of blocks, so
they meet in a bucket of those blocks.  Within a bucket a table of Hamming
distances to reference fingerprints (pivots) discards most pairs: by the
triangle inequality no coordinate of a linked pair differs by more than the
permitted bits.  Only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorflow.llm.staging import staged

SHINGLE = 3
MAX_BITS = 3
# Blocks that the 64 bits are cut into, coarse to fine.  A bucket of more than CROWD fingerprints is dealt
# anew by the next; with 16 blocks, three free ones have 12 bits, so no bucket can hold more than CROWD.
BLOCKS = (5, 8, 16)
CROWD = 4096
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    counts = np.zeros(2048, np.int64)
    for at in range(0, total, 1 << 16):
        part = min(total - at, 1 << 16)
        hashes = np.fromiter(map(xxh64_intdigest, shingles_of(shingles, part), repeat(42)), "<u8", part)
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def shingles_of(shingles: Iterator[bytes], n: int) -> Iterator[bytes]:
    """The next ``n`` shingles."""
    return (x for _, x in zip(range(n), shingles))


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a bigint."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return hashed(text)


def _buckets(blocks: int, bits: int) -> Column:
    """The bucket keys of column ``f``: for each choice of ``bits`` free blocks, the other blocks' bits."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    keys = []
    for k, free in enumerate(combinations(range(blocks), bits)):
        mask = (1 << 64) - 1
        for b in free:
            mask &= ~(((1 << int(edges[b + 1] - edges[b])) - 1) << int(edges[b]))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("choice"), F.col("f").bitwiseAND(F.lit(signed)).alias("same")))
    return F.array(*keys)


def _linked(f: np.ndarray, start: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, one it is connected with in its bucket (the smallest index of its component).

    ``f`` is sorted by bucket; ``start`` numbers the buckets.
    """
    table = np.bitwise_count(f[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], start))
    f, start, table = f[order], start[order], table[order]
    label = np.arange(len(f))
    at = label.copy()
    step = 1
    while True:
        at = at[at + step < len(f)]
        # a bucket is sorted by its first pivot distance: once that differs too much, so do all that follow
        at = at[(start[at] == start[at + step]) & (table[at + step, 0] - table[at, 0] <= bits)]
        if not len(at):
            break
        left = at[np.abs(table[at, 1:] - table[at + step, 1:]).max(axis=1) <= bits]
        left = left[np.bitwise_count(f[left] ^ f[left + step]) <= bits]
        while len(left := left[label[left] != label[left + step]]):
            a, b = label[left], label[left + step]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != (root := label[label])).any():
                label = root
        step += 1
    out = np.empty_like(label)
    out[order] = order[label]
    return out


def _bucket_links(bits: int):
    """Links within each bucket of a partition sorted by bucket, in pieces of whole buckets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, crowd = pd.DataFrame(), None
        for last, pdf in _with_last(batches):
            rest = pd.concat([rest, pdf], ignore_index=True) if len(rest) else pdf
            new = ((rest["choice"].diff() != 0) | (rest["same"].diff() != 0)).to_numpy().copy()
            new[:1] = True
            start = np.cumsum(new)
            cut = len(rest) if last else int(np.flatnonzero(new)[-1]) if len(rest) else 0
            if not last and len(rest) - cut > CROWD:  # one bucket that goes on: pass it on in pieces
                crowd, cut = tuple(rest[["choice", "same"]].iloc[-1]), len(rest)
            done, start, rest = rest.iloc[:cut], start[:cut], rest.iloc[cut:]
            if not len(done):
                continue
            many = np.bincount(start)[start] > CROWD
            if crowd:
                many |= ((done["choice"] == crowd[0]) & (done["same"] == crowd[1])).to_numpy()
            f = done["f"].to_numpy()
            yield pd.DataFrame({"a": f[many], "b": f[many], "crowded": True})
            f, start = f[~many], start[~many]
            size = np.bincount(start)[start] if len(start) else start
            f, start = f[size > 1], start[size > 1]
            if len(f):
                to = f[_linked(f.view(np.uint64), start, bits)]
                yield pd.DataFrame({"a": f[to != f], "b": to[to != f], "crowded": False})

    return run


def _with_last(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Each batch with whether it is the last."""
    held = None
    for pdf in batches:
        if held is not None:
            yield False, held
        held = pdf
    if held is not None:
        yield True, held


def links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``f`` within ``bits`` of each other.

    Not every pair is listed: each bucket gives a star for each of its components.
    """
    found = None
    for blocks in BLOCKS:
        dealt = prints.select("f", F.explode(_buckets(blocks, bits)).alias("k")).select("f", "k.*")
        out = staged(dealt.repartition("choice", "same").sortWithinPartitions("choice", "same")
                     .mapInPandas(_bucket_links(bits), "a bigint, b bigint, crowded boolean"), "simhash-links")
        here = out.where("not crowded").select("a", "b").distinct()
        found = here if found is None else found.union(here)
        crowded = out.where("crowded").select(F.col("a").alias("f")).distinct()
        if blocks == BLOCKS[-1] or crowded.isEmpty():
            return found
        prints = crowded


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) is connected with.

    Every round links the neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left.  The
    rounds grow with the logarithm of a component's length.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "component-links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        hub = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(hub, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "component-links")
        hub = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(hub, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(hub).distinct())
        edges = staged(small, "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_copies(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    component_id is the smallest doc_id that a document reaches over links.

    - A null or empty text has fingerprint 0 and is linked like any other.
    - Repeated rows each give a row, in the same component.
    - A null doc_id is never a component's id, unless the component has no other.
    - Other columns are not read; an empty table gives an empty result.
    """
    return _grouped(docs, shingle, bits).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Every row's fingerprint ``f`` and component_id; ``own`` names the row and ``kept`` the row that stays of its component."""
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3: the blocks are made for three differing bits")
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text"))
    prints = staged(docs.select("doc_id", own.alias("own"), fingerprints(F.col("text"), shingle).alias("f")), "simhash")
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first"), F.min("own").alias("kept"))
    roots = components(links(first.select("f"), bits))
    roots = first.join(roots, F.col("f") == F.col("node"), "left").select(
        "f", "first", "kept", F.coalesce("root", "f").alias("root"))
    ids = roots.groupBy("root").agg(F.min("first").alias("component_id"), F.min("kept").alias("kept"))
    return prints.join(roots.select("f", "root").join(ids, "root"), "f")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` less all near-copies but one of each group, the one with the smallest doc_id.

    - A row is known by doc_id and text: other texts under the same id have groups of their own.
    - Rows that repeat both stay or go together.  A null doc_id comes after all others.
    - All columns pass through; an empty table gives an empty result.
    """
    gone = _grouped(docs, shingle, bits).where("own != kept").select(F.col("own.doc_id").alias("gone_id"), F.col("own.text").alias("gone_text")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_text"]), "left_anti")
