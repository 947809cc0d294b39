"""Pack tokenised documents into as few training sequences as possible.

Pieces of one length are alike, so packing works on the number of pieces of
each length: a table with at most one row per token count, whatever the size of
the corpus.  Bin after bin, a bitset of reachable sums finds the set of lengths
that leaves the least slack; it is used as often as its lengths last.  Pieces
then take their places by their rank among those of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.staging import staged

LENGTH = 4096
END = 1
VOCABULARY = "word_bpe_49k.json"
# Distinct chunks whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of chunks of text between blanks.

    This vocabulary never joins text over white space, so a document's ids are
    those of its chunks, one after the other.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if m := _SIMPLE.fullmatch(chunk):  # one word: the model needs no clean-up and no split before it
            ids = [t.id for part in m.groups() if part for t in self.model.tokenize(
                part.lower().encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        self[chunk] = out = np.array(ids, "<u4").tobytes()
        return out

    def document(self, text: str | None) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def _pieces(path: str, length: int, end: int, with_ids: bool):
    """Tokenise, and cut what is longer than a sequence."""
    known: list[ChunkIds] = []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not known:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            known.append(ChunkIds(path))
        closing = np.array([end], "<u4").tobytes()
        for pdf in batches:
            rows = []
            for doc, text in zip(pdf["doc_id"], pdf["text"]):
                ids = known[0].document(text) + closing
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<i4")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return run


def tokenised(docs: DataFrame, path: str, length: int = LENGTH, end: int = END, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, each document closed by the id ``end``."""
    # as text, ids pass through Python unchanged, also beside null ones
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _pieces(path, length, end, with_ids), f"doc_id string, {PIECES}" + ", ids array<int>" * with_ids).withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, largest first, that fill ``room`` best; none is used more often than it is counted.

    Bit s of a set is 1 if s tokens can be made up.  One set is kept per length,
    to walk back from the fullest sum.
    """
    sets = [1]
    used: list[tuple[int, int]] = []
    mask = (1 << (room + 1)) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, times = min(counts[size], room // size), 1
        while left:  # 1, 2, 4, ... copies at once make up any number of copies
            take = min(times, left)
            now = (sets[-1] | sets[-1] << (size * take)) & mask
            if now != sets[-1]:
                sets.append(now)
                used.append((size, take))
            left -= take
            times *= 2
        if sets[-1] >> room & 1:
            break
    total = sets[-1].bit_length() - 1
    out: list[int] = []
    for k in range(len(used), 0, -1):
        size, take = used[k - 1]
        if not sets[k - 1] >> total & 1:
            out += [size] * take
            total -= size * take
    return sorted(out, reverse=True)


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, int, list[int]]]:
    """(first sequence, number of sequences, lengths in each) until no piece is left.

    The longest piece left is always in the next bin, beside the fullest
    combination of the others.
    """
    left = {s: n for s, n in counts.items() if n}
    out, first = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        sizes = [longest, *fullest({s: n for s, n in rest.items() if n}, length - longest)]
        need = {s: sizes.count(s) for s in sizes}
        times = min(left[s] // n for s, n in need.items())
        out.append((first, times, sizes))
        first += times
        for s, n in need.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
    return out


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id each goes to and its offset there.

    Sequences are filled from offset 0 without gaps.  Rows that repeat are
    packed as often as they come; without rows there are no sequences.
    """
    spark = pieces.sparkSession
    # pieces of one length are ranked in as many groups as there are shuffle partitions
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    dealt = pieces.withColumn("salt", salt)
    each = dealt.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in each.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    each = each.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    # places: the k-th piece of a length goes to the range of ranks that holds k
    taken: dict[int, int] = {}
    places = []
    for first, times, sizes in plan(counts, length):
        offset = 0
        for size in sizes:
            at = taken.get(size, 0)
            places.append((size, at, at + times, first, offset))
            taken[size] = at + times
            offset += size
    ranges = spark.createDataFrame(pd.DataFrame(places, columns=["length", "lo", "hi", "first", "offset"], dtype="int64"),
                                   "length bigint, lo bigint, hi bigint, first bigint, offset bigint")
    by_length = ranges.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "first", "offset"))).alias("ranges"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = dealt.withColumn("rank", within).join(each, ["length", "salt"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    place = F.filter("ranges", lambda r: (r["lo"] <= F.col("rank")) & (F.col("rank") < r["hi"]))[0]
    return (ranked.join(F.broadcast(by_length), "length").withColumn("place", place)
            .select(*pieces.columns, (F.col("place.first") + F.col("rank") - F.col("place.lo")).alias("sequence_id"),
                    F.col("place.offset").alias("offset")))


def packed_documents(docs: DataFrame, path: str, length: int = LENGTH, end: int = END,
                     with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` with the vocabulary file ``path`` and pack the pieces into sequences.

    Returns doc_id, piece, start, length, ids_crc32 (and ids), sequence_id and
    offset, one row per piece.

    - A null or empty text is a document of the closing id alone.
    - Only documents longer than a sequence are cut, into whole sequences and a rest.
    - Repeated rows and null doc_ids are packed like others; other columns are not read.
    """
    return pack(staged(tokenised(docs, path, length, end, with_ids), "token-pieces"), length)
