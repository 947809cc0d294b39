"""Find the vectors with the largest inner products, with a hierarchical k-means tree.

The tree is fitted to a bounded sample and every vector is put into one of its
leaves.  A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the one whose centre has the largest inner product is
opened next.  How many leaves a query visits is widened until an exact search
for some queries shows the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

NEAREST = 20
RECALL = 0.96
BRANCHES = 8
# The tree is fitted to about SAMPLE vectors; a leaf holds at least about LEAF of them, and in a small table more:
# with leaves of some times sqrt(rows) vectors, choosing leaves and searching them cost about the same.
SAMPLE = 20_000
LEAF = 40
LEAF_ROOTS = 8
# Queries that are also searched exactly, to learn how many leaves to visit.
CALIBRATION = 256
# Most vectors, and most queries, of a leaf that meet in one task.
BLOCK = 8192

HITS = "probe bigint, vec_id bigint, score double"


@dataclass
class Tree:
    """Centres of all nodes, and the children of those that are no leaves."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, rows: np.ndarray, rng: np.random.Generator, leaf: int, branches: int) -> int:
        """Add a node over ``rows`` and all below it; returns its number."""
        node = len(self.centres)
        self.centres.append(rows.mean(axis=0))
        self.children.append([])
        if len(rows) > leaf:
            own = k_means(rows, branches, rng)
            parts = [rows[own == k] for k in np.unique(own)]
            if len(parts) > 1:  # equal vectors can't be split
                self.children[node] = [self.grow(p, rng, leaf, branches) for p in parts]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root on, the nearest centre."""
        leaf, todo = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            leaf[own] = node
            if len(own) and (below := self.children[node]):
                near = nearest_centre(rows[own], np.array([self.centres[c] for c in below]))
                todo += [(c, own[near == k]) for k, c in enumerate(below)]
        return leaf

    def visits(self, queries: np.ndarray, most: int, sizes: dict[int, int] | None = None, least: int = 0) -> Iterator[list[int]]:
        """For each query its first ``most`` leaves, best bin first, and more until they hold ``least`` vectors.

        ``sizes`` has the number of vectors of each leaf that is not empty.
        """
        for scores in queries @ np.array(self.centres).T:
            scores, queue, found, held = scores.tolist(), [(0.0, 0)], [], 0
            while queue and (len(found) < most or held < least):
                node = heapq.heappop(queue)[1]
                if not self.children[node]:
                    found.append(node)
                    held += sizes.get(node, 0) if sizes else 0
                for c in self.children[node]:
                    heapq.heappush(queue, (-scores[c], c))
            yield found


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre with the smallest distance to each row."""
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Cluster of each row after some rounds of Lloyd's algorithm."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    own = nearest_centre(rows, centres)
    for _ in range(rounds):
        centres = np.array([rows[own == j].mean(axis=0) if (own == j).any() else centres[j] for j in range(len(centres))])
        before, own = own, nearest_centre(rows, centres)
        if (own == before).all():
            break
    return own


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)


def best(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index into ``rows``, score) of the ``most`` best rows for each query, ties to smaller ids."""
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        rough = part @ rows.T
        for q, s in zip(part, rough):
            near = np.arange(len(s))
            if len(s) > most:
                least = np.partition(s, -most)[-most]
                near = np.flatnonzero(s >= least - 1e-9 * (1 + abs(least)))
            # a matrix product may round equal vectors differently; this sum does not
            exact = (rows[near] * q).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:most]
            yield near[order], exact[order]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has numbers only, and not all of them are zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _top(hits: DataFrame, most: int) -> DataFrame:
    """The ``most`` best hits of each probe."""
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _exact(index: DataFrame, probes: list, most: int) -> DataFrame:
    """The ``most`` best vectors of the whole index for a few probes, with their leaves."""
    numbers, queries = np.array([r["probe"] for r in probes]), np.array([r["vector"] for r in probes], np.float64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                ids, leaf = pdf["vec_id"].to_numpy(), pdf["leaf"].to_numpy()
                for n, (at, score) in zip(numbers, best(queries, _matrix(pdf["vector"]), ids, most)):
                    yield pd.DataFrame({"probe": n, "vec_id": ids[at], "score": score, "leaf": leaf[at]})

    return _top(index.mapInPandas(run, f"{HITS}, leaf bigint"), most)


def leaves_to_visit(tree: Tree, index: DataFrame, probes: DataFrame, most: int, recall: float) -> int:
    """The fewest leaves that find a share ``recall`` of the exact neighbours of some probes."""
    some = probes.orderBy(F.xxhash64("probe")).limit(CALIBRATION).collect()
    if not some:
        return 1
    orders = dict(zip((r["probe"] for r in some), tree.visits(np.array([r["vector"] for r in some], np.float64), len(tree.centres))))
    depth = sorted(orders[r["probe"]].index(r["leaf"]) for r in _exact(index, some, most).select("probe", "leaf").collect())
    return depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))) - 1)] + 1


def _search(most: int):
    """The best hits of the probes of a block among the vectors of a block."""

    def run(rows: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(probes):
            return pd.DataFrame({"probe": [], "vec_id": [], "score": []}).astype({"probe": "int64", "vec_id": "int64"})
        ids, number, hits, scores = rows["vec_id"].to_numpy(), [], [], []
        for n, (at, score) in zip(probes["probe"], best(_matrix(probes["vector"]), _matrix(rows["vector"]), ids, most)):
            number.append(np.full(len(at), n))
            hits.append(ids[at])
            scores.append(score)
        return pd.DataFrame({"probe": np.concatenate(number), "vec_id": np.concatenate(hits), "score": np.concatenate(scores)})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, most: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` vectors with the largest inner products for each query.

    Both tables have vec_id and embedding.  A vector is no neighbour of a query
    with its own vec_id.  Scores are exact, in double precision; equal ones are
    ranked by vec_id.  About a share ``recall`` of the true neighbours is found.

    - Null vectors, zero vectors and those with a null or non-finite component take no part, nor do null ids.
    - Vectors meet those of their own length only.
    - Repeated rows count once.  Other columns are not read; an empty table gives an empty result.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
            F.col("vec_id").isNotNull() & usable(F.col("vector")))

    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().collect()  # one row for each length
    found = [_nearest(*(df.where(F.size("vector") == s["size"]) for df in (rows, asked)), s, most, recall) for s in sizes]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest(rows: DataFrame, asked: DataFrame, size: Row, most: int, recall: float) -> DataFrame:
    """nearest() for usable vectors (vec_id, vector) of one length; ``size`` has it and their number."""
    spark = rows.sparkSession
    # of equal vectors only those with the smallest ids can be among the nearest; one more, for the query's own
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = rows.withColumn("copy", copies).where(F.col("copy") <= most + 1).drop("copy").distinct()
    asked = staged(asked.distinct(), "queries")
    probes = staged(asked.groupBy("vector").agg(F.min("vec_id").alias("probe")), "probes")

    share = min(1.0, SAMPLE / size["count"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("tree")), F.lit(1_000_000)) < share * 1_000_000)
    sample = sample.orderBy("vec_id").limit(2 * SAMPLE).select("vector").toPandas()
    leaf_size = max(LEAF, int(LEAF_ROOTS * len(sample) / size["count"]**0.5))
    tree = Tree()
    tree.grow(_matrix(sample["vector"]) if len(sample) else np.zeros((1, size["size"])), np.random.default_rng(3), leaf_size, BRANCHES)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("bigint")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(shared.value.place(_matrix(v)))

    index = staged(rows.withColumn("leaf", leaf("vector")), "vector-index")
    wide = leaves_to_visit(tree, index, probes, most + 1, recall)
    sizes = {r["leaf"]: r["n"] for r in index.groupBy("leaf").agg(F.count("*").alias("n")).collect()}

    @F.pandas_udf("array<bigint>")
    def visited(v: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.visits(_matrix(v), wide, sizes, most + 1)))

    visits = probes.withColumn("leaf", F.explode(visited("vector")))

    def blocks(df: DataFrame, name: str) -> DataFrame:  # one row per leaf
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    parts = blocks(index, "row_blocks").join(blocks(visits, "probe_blocks"), "leaf")

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (df.join(F.broadcast(parts), "leaf").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    meet = ["leaf", "row_blocks", "probe_blocks"]
    hits = (dealt(index, "vec_id", "row_blocks", "probe_blocks").groupBy(*meet)
            .cogroup(dealt(visits, "probe", "probe_blocks", "row_blocks").groupBy(*meet))
            .applyInPandas(_search(most + 1), HITS))
    found = _top(hits, most + 1).join(probes, "probe").groupBy("vector").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    own = asked.join(found, "vector").select(
        F.col("vec_id").alias("query_id"),
        F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, most)).alias("at", "hit"))
    return own.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
