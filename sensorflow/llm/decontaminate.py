"""Find benchmark passages in training text, and remove them.

The benchmark's word windows travel to every task as a hash set.  A scan hashes
each window of a document, looks it up in a bit filter, and compares the words
of what is left, so a hash collision is never a hit.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

WINDOW = 10
# Benchmark words in one broadcast set; a larger benchmark is scanned for in several passes.
BROADCAST_WORDS = 2_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BLANKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_ODD = np.random.default_rng(11).integers(1, 2**62, 1024, dtype=np.int64) * 2 + 1
_FILTER_BITS = 22

FOUND = "struct<n_words:bigint, spans:array<struct<start:int,end:int>>, items:array<string>>"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_BLANKS).lower().split()


class WindowSet:
    """The windows of some benchmark items, by length, with a bit filter of their hashes."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        self.by_length: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            w = words(text)
            n = min(size, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                self.by_length[n][tuple(w[i:i + n])].add(item)
        self.filters = {}
        for n, windows in self.by_length.items():
            flat = np.fromiter((hash(x) for win in windows for x in win), np.int64, n * len(windows))
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[self._slots(flat, n)[::n]] = True
            self.filters[n] = seen

    @staticmethod
    def _slots(hashes: np.ndarray, n: int) -> np.ndarray:
        """Filter slot of the window of ``n`` words that begins at each word."""
        total = np.zeros(len(hashes) - n + 1, np.int64)
        for k in range(n):
            total += hashes[k:len(hashes) - n + 1 + k] * _ODD[k % len(_ODD)]
        return (total.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, hit word ranges [start, end), and the items whose windows occur."""
        w = words(text)
        hashes = np.fromiter(map(hash, w), np.int64, len(w))
        spans, found = [], set()
        for n, windows in self.by_length.items():
            if len(w) < n:
                continue
            for i in np.flatnonzero(self.filters[n][self._slots(hashes, n)]).tolist():
                if items := windows.get(tuple(w[i:i + n])):
                    spans.append((i, i + n))
                    found |= items
        return len(w), merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same coverage as sorted ranges that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(shared, size: int, text: Column, before: Column) -> Column:
    """Look for the broadcast items in ``text`` and add what is found to ``before``."""
    made = {}

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, so_far: pd.DataFrame) -> pd.DataFrame:
        if not made:  # once per worker: word hashes hold within a process
            made["set"] = WindowSet(shared.value, size)
        rows = []
        for t, spans, items in zip(texts, so_far["spans"], so_far["items"]):
            n, new, found = made["set"].find(t)
            spans = merged([(x["start"], x["end"]) for x in spans] + new)
            rows.append((n, [{"start": a, "end": b} for a, b in spans], sorted({*items, *found} - {None})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(text, before)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                   broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """(row, found): each row of ``docs`` as a struct, and what its text holds of ``benchmark``.

    ``found`` has n_words, spans (word ranges inside any occurrence of a window)
    and items (ids, as text, of the items with occurring windows).  A window is
    ``size`` consecutive words of an item; an item of fewer words is one window.

    - Null and wordless texts have no words and no hits; wordless items match nothing.
    - An item with a null id marks words but is not listed; repeated items count once.
    - Other columns pass through inside ``row``; without documents the result is empty.
    """
    spark = docs.sparkSession
    sized = benchmark.select(F.col("item_id").cast("string").alias("item"), "text",
                             (F.length("text") / 2 + 1).alias("most"))
    passes = int((sized.agg(F.sum("most")).first()[0] or 0) // broadcast_words) + 1
    out = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found")).withColumn(
        "found", F.struct(F.lit(0).cast("bigint").alias("n_words"),
                          F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                          F.array().cast("array<string>").alias("items")))
    for k in range(passes):
        part = sized.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).select("item", "text").distinct()
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        out = out.withColumn("found", _scan(shared, size, F.col("row.text"), F.col("found")))
        if k + 1 < passes:  # one set at a time in memory
            out = staged(out, "benchmark-pass")
    return out


def n_hit(found: Column) -> Column:
    """Number of words inside the spans of ``found``."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def _cut(text: str, spans) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for s in spans:
        out.append(text[at:places[s["start"]][0]])
        at = places[s["end"] - 1][1]
    return "".join(out) + text[at:]


def cut_spans(text: Column, spans: Column) -> Column:
    """Texts without the given word ranges."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not len(s) else _cut(t, s) for t, s in zip(texts, found)], dtype=object)

    return cut(text, spans)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", size: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or without those passages only.

    ``remove`` is "documents" or "spans".  The columns stay those of ``docs``;
    see find_benchmark for null and odd values.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = find_benchmark(docs, benchmark, size)
    if remove == "documents":
        return found.where(F.size("found.spans") == 0).select("row.*")
    text = F.when(F.size("found.spans") == 0, F.col("row.text")).otherwise(cut_spans(F.col("row.text"), F.col("found.spans")))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
