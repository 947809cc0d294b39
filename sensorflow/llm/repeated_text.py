"""Find and remove every byte string of some length that stands in the corpus more than once.

A suffix array over all bytes would be many times the corpus.  This one is
sparse: in every stretch of ``size`` bytes the substring with the smallest hash
is its anchor, so equal stretches have equal anchors, about one byte in 85 is
one, and an anchor that occurs once rules out all stretches around it.  Where an
anchor repeats, the texts after it and, read backwards, before it are sorted by
deep-shallow sorting: multikey quicksort to a shallow depth, eight bytes at a time,
then blind tries for what still has a long common prefix.  Two stretches are equal if they are
neighbours in both orders for as long as they reach to either side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sensorflow.llm.staging import staged

SIZE = 200
# Prefix that is sorted by multikey quicksort, in words of eight bytes, before blind tries take over.
SHALLOW = 24
# Most different contexts of one anchor that are sorted together.
CROWD = 4096
# Bytes scanned, and contexts sorted, at once.
BLOCK, SORTED = 1 << 20, 30_000

_RANDOM = np.random.default_rng(17)
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)

# n starts of stretches from byte ``lo`` on share the anchor ``ahead`` bytes after ``lo``;
# ``region`` is a hash of all text that these stretches cover.
ANCHORS = "doc bigint, lo int, ahead int, n int, anchor bigint, region bigint"


def anchor_length(size: int) -> int:
    """Bytes of an anchor: a power of two, about a sixth of a stretch."""
    return 1 << max(0, (size // 6).bit_length() - 1)


def anchors(buffer: bytes, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(lo, ahead, n, anchor) over texts that stand in ``buffer`` one after the other and end at ``ends``."""
    width = anchor_length(size)
    starts = len(buffer) - size + 1
    if starts <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    h, step, k = _BYTES[np.frombuffer(buffer, np.uint8)], 1, 0
    while step < width:  # hashes of 1, 2, 4, ... bytes
        h = h[:-step] * _ODD[k] + h[step:]
        step, k = 2 * step, k + 1
    h ^= h >> np.uint64(31)
    h *= _ODD[k]
    least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the leftmost is the anchor
    span, step = size - width + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:starts], least[span - step:][:starts])
    at = (least & _PLACE).astype(np.int64)

    whole = np.ones(starts + 1, bool)  # stretches that don't run into the next text
    whole[-1] = False
    for end in ends.tolist():
        whole[max(0, end - size + 1):end] = False
    turn = np.ones(starts + 1, bool)
    turn[1:-1] = at[1:] != at[:-1]
    turn[1:] |= ~whole[:-1]
    lo = np.flatnonzero(turn[:-1] & whole[:-1])
    last = np.flatnonzero((turn[1:] | ~whole[1:]) & whole[:-1])
    return lo, at[lo] - lo, last - lo + 1, h[at[lo]].view(np.int64)


def _scan(size: int):
    """Anchors of all texts of a partition."""

    def block(docs: list, offsets: list, parts: list[bytes]) -> pd.DataFrame:
        buffer = b"".join(parts)
        ends = np.cumsum([len(x) for x in parts])
        lo, ahead, n, anchor = anchors(buffer, ends, size)
        own = np.searchsorted(ends, lo, side="right")
        region = np.fromiter((xxh3_64_intdigest(buffer[a:b]) for a, b in zip(lo.tolist(), (lo + n + size - 1).tolist())),
                             np.uint64, len(lo)).view(np.int64)
        first = np.concatenate(([0], ends[:-1]))[own]
        return pd.DataFrame({"doc": np.array(docs, np.int64)[own], "lo": lo - first + np.array(offsets, np.int64)[own],
                             "ahead": ahead, "n": n, "anchor": anchor, "region": region})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, offsets, parts, held = [], [], [], 0
        for pdf in batches:
            for doc, text in zip(pdf["doc"], pdf["text"]):
                for at in range(0, max(1, len(text) - size + 1), BLOCK):  # a long text in pieces that overlap
                    part = text[at:at + BLOCK + size - 1]
                    docs.append(doc)
                    offsets.append(at)
                    parts.append(part)
                    held += len(part)
                    if held >= BLOCK:
                        yield block(docs, offsets, parts)
                        docs, offsets, parts, held = [], [], [], 0
        if parts:
            yield block(docs, offsets, parts)

    return run


def blind_trie(rows: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of ``rows``, all of one length, and each one's common prefix with the row before it.

    A node knows only at which byte its branches differ.  A new row first goes
    down blindly, is compared with the one leaf that it meets, and then gets
    its place.
    """
    width, numbers = len(rows[0]), [int.from_bytes(r) for r in rows]
    # a node is [byte at which its branches differ, branches] or, as a leaf, [-1, rows]
    root: list = [-1, [0]]
    for i in range(1, len(rows)):
        row, node = rows[i], root
        while node[0] >= 0:
            node = node[1].get(row[node[0]]) or next(iter(node[1].values()))
        met = node[1][0]
        same = width - ((numbers[met] ^ numbers[i]).bit_length() + 7) // 8
        if same == width:
            node[1].append(i)
            continue
        above, node = None, root
        while 0 <= node[0] < same:
            above, node = node, node[1][row[node[0]]]
        if node[0] == same:
            node[1][row[same]] = [-1, [i]]
            continue
        new = [same, {rows[met][same]: node, row[same]: [-1, [i]]}]
        if above:
            above[1][row[above[0]]] = new
        else:
            root = new
    order, common, todo = [], [], [(root, 0)]
    while todo:
        node, shared = todo.pop()
        if node[0] < 0:
            order += node[1]
            common += [shared] + [width] * (len(node[1]) - 1)
        else:
            below = sorted(node[1].items())
            todo += [(child, node[0] if k else shared) for k, (_, child) in reversed(list(enumerate(below)))]
    return order, common


def multikey_quicksort(words: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the rows of ``words`` within each group; ``group`` is sorted.

    Every part that is still open is split by one of its own words into smaller,
    equal and larger rows.  Equal rows go on with their next word.  All parts
    are split in the same step.
    """
    order, depth = np.arange(len(words)), np.zeros(len(words), np.int64)
    at, part = order.copy(), np.cumsum(np.diff(group, prepend=group[:1]) != 0)  # open places, and the part of each
    while len(at):
        word = words[order[at], depth[at]]
        size = np.bincount(part)
        first = np.cumsum(size) - size
        three = np.stack([word[first], word[first + size // 2], word[first + size - 1]])
        pivot = np.sort(three, axis=0)[1][part]
        side = 1 + (word > pivot).astype(np.int64) - (word < pivot)
        piece = 3 * part + side
        count = np.bincount(piece, minlength=3 * len(size))
        begin = np.cumsum(count) - count
        place = np.empty(len(at), np.int64)
        for s in range(3):  # rows of one side keep their order
            rows, own = np.flatnonzero(side == s), count[s::3]
            place[rows] = np.arange(len(rows)) + np.repeat(begin[s::3] - (np.cumsum(own) - own), own)
        moved = at[place]
        order[moved], depth[moved] = order[at], depth[at] + (side == 1)
        piece = np.repeat(np.arange(len(count)), count)
        still = (count[piece] > 1) & (depth[at] < words.shape[1])
        at, part = at[still], np.unique(piece[still], return_inverse=True)[1]
    return order


def deep_shallow(texts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``texts``, a byte matrix, within each group, and each row's common prefix with the one before.

    The first row of a group has -1.  ``group`` is sorted.
    """
    width = texts.shape[1]
    start = np.ascontiguousarray(texts[:, :SHALLOW])
    order = multikey_quicksort(start.view(">u8").astype(np.uint64), group)
    differ = start[order[1:]] != start[order[:-1]]
    common = np.full(len(texts), -1)
    common[1:] = np.where(np.diff(group) != 0, -1, np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    first = np.flatnonzero(common < width)
    for a, b in zip(first.tolist(), np.append(first[1:], len(texts)).tolist()):
        if b - a > 1:  # a long common prefix
            own, shared = blind_trie([texts[i].tobytes() for i in order[a:b]])
            order[a:b] = order[a:b][own]
            common[a + 1:b] = shared[1:]
    return order, common


def _matrix(parts: list[bytes], width: int) -> np.ndarray:
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)


def repeated_starts(texts: list[bytes], ahead: np.ndarray, n: np.ndarray, count: np.ndarray, group: np.ndarray,
                    size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the ``n`` stretches of each text that occur again in its group; -1 if none does.

    ``count`` says how often each text stands in the corpus.
    """
    after = deep_shallow(_matrix([t[a:] for t, a in zip(texts, ahead)], size), group)
    before = deep_shallow(_matrix([t[:a][::-1] for t, a in zip(texts, ahead)], size), group)

    def alike(side: tuple[np.ndarray, np.ndarray], length: int) -> np.ndarray:
        """A number for each row, equal if the first ``length`` bytes are."""
        out = np.empty(len(texts), np.int64)
        out[side[0]] = np.cumsum(side[1] < length)
        return out

    first, last = np.full(len(texts), -1), np.full(len(texts), -1)
    for back in range(int(ahead.max()), int((ahead - n).min()), -1):  # stretches that begin so many bytes before the anchor
        rows = np.flatnonzero((back <= ahead) & (back > ahead - n))
        code = alike(before, back)[rows] * (len(texts) + 1) + alike(after, size - back)[rows]
        _, which = np.unique(code, return_inverse=True)
        found = rows[np.bincount(which, weights=count[rows])[which] > 1]
        last[found] = ahead[found] - back
        first[found] = np.where(first[found] < 0, ahead[found] - back, first[found])
    return first, last


def _sort_contexts(size: int):
    """repeated_starts for a partition that is sorted by anchor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def done(pdf: pd.DataFrame) -> pd.DataFrame:
            group = (pdf["anchor"].diff() != 0).cumsum().to_numpy()
            first, last = repeated_starts(pdf["text"].tolist(), pdf["ahead"].to_numpy("int64"), pdf["n"].to_numpy("int64"),
                                          pdf["count"].to_numpy("int64"), group, size)
            return pdf[["anchor", "region"]].assign(first=first, last=last)[first >= 0]

        for pdf in batches:
            held.append(pdf)
            if sum(map(len, held)) >= SORTED:
                rows = pd.concat(held, ignore_index=True)
                whole = rows["anchor"] != rows["anchor"].iloc[-1]
                if whole.any():
                    yield done(rows[whole])
                held = [rows[~whole]]
        rows = pd.concat(held, ignore_index=True) if held else pd.DataFrame()
        if len(rows):
            yield done(rows)

    return run


REGIONS = "anchor bigint, region bigint, ahead int, n int, count bigint, crowded boolean"


def _cut_regions(size: int):
    """The text of the wanted regions of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(w["anchor"], w["region"], w["ahead"], w["n"], w["count"], w["crowded"], t[w["lo"]:w["lo"] + w["n"] + size - 1])
                    for t, wanted in zip(pdf["text"], pdf["wanted"]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "region", "ahead", "n", "count", "crowded", "text"])

    return run


def _resolved(contested: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(anchor, region, first, last) for regions that share their anchor with other regions."""
    wanted = contested.groupBy("one.doc").agg(F.collect_list(F.struct(
        "anchor", "region", "one.lo", "one.ahead", "one.n", "count", "crowded")).alias("wanted"))
    texts = staged(docs.dropDuplicates(["doc"]).join(wanted, "doc").select("text", "wanted")
                   .mapInPandas(_cut_regions(size), f"{REGIONS}, text binary"), "anchor-contexts")
    sort = (texts.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(_sort_contexts(size), "anchor bigint, region bigint, first int, last int"))
    # an anchor with too many contexts to sort together: its stretches are dealt out one by one
    single = texts.where("crowded").select("anchor", "region", "count", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.md5(F.substr("text", i + 1, F.lit(size))))).alias("at", "stretch"))
    again = single.groupBy("stretch").agg(F.sum("count").alias("times")).where("times > 1")
    crowded = single.join(again, "stretch").groupBy("anchor", "region").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    return sort.union(crowded)


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """(doc, spans) from (doc, text): stretches that occur again; spans may overlap."""
    found = staged(docs.mapInPandas(_scan(size), ANCHORS), "anchors")
    # keys are written before a join on them, so that Spark can split it where one anchor is very frequent
    again = staged(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchor-keys")
    found = staged(found.join(again, "anchor"), "repeated-anchors")
    regions = staged(found.groupBy("anchor", "region").agg(
        F.count("*").alias("count"), F.min(F.struct("doc", "lo", "ahead", "n")).alias("one")), "regions")
    shared = staged(regions.groupBy("anchor").agg(F.count("*").alias("regions")).where("regions > 1"), "anchor-keys")
    contested = regions.join(shared.withColumn("crowded", F.col("regions") > CROWD).drop("regions"), "anchor")
    copied = regions.where("count > 1").select(
        "anchor", "region", F.lit(0).alias("first"), (F.col("one.n") - 1).alias("last"))
    edges = _resolved(contested, docs, size).join(
        regions.where("count > 1").select("anchor", "region"), ["anchor", "region"], "left_anti")
    return (found.join(copied.union(edges), ["anchor", "region"])
            .groupBy("doc").agg(F.collect_list(F.struct(
                (F.col("lo") + F.col("first")).alias("start"), (F.col("lo") + F.col("last") + size).alias("end"))).alias("spans")))


CUT = "struct<n_bytes:bigint, spans:array<struct<start:int,end:int>>, kept:binary, kept_sha256:string>"


def _cut(text: Column, spans: Column, with_kept: bool) -> Column:
    """What is left of a text without its spans."""

    @F.pandas_udf(CUT)
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for t, spans in zip(texts, found):
            merged: list[list[int]] = []
            for a, b in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            edges = [0, *(x for s in merged for x in s), len(t)]
            kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(t), [{"start": a, "end": b} for a, b in merged], kept if with_kept else None,
                         hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept", "kept_sha256"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, size: int = SIZE, with_kept: bool = True) -> DataFrame:
    """doc_id and what is left of each text without bytes that belong to a repeated string of ``size`` bytes.

    Texts are compared as UTF-8 bytes and never joined.  A byte goes if any
    string of ``size`` bytes that covers it also starts anywhere else, in the
    same text or another; all occurrences go.  ``found`` has n_bytes, the
    removed spans, kept (the remaining bytes, unless ``with_kept`` is false;
    a cut may split a character) and their SHA-256.

    - A null text is an empty one; texts shorter than ``size`` stay whole.
    - Rows that repeat count as further occurrences, so their long texts go entirely.
    - Null doc_ids are allowed; other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("doc", "text"), size)
    return rows.join(spans, "doc", "left").select("doc_id", _cut(F.col("text"), F.col("spans"), with_kept).alias("found"))
