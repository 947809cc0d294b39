"""Resampling, vector codes and quality scores against plain versions, on few rows with nulls, ties and repeats.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorflow.llm import quality, queries, resampling, vector_codes

from . import brute


def word_runs(text: str | None) -> tuple[int, list[int]]:
    """Number of words, and the bucket of each run of one to three of them."""
    w = brute.WORD.findall(brute.lowered(text))
    return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def drawn_plainly(rows: list[tuple[int | None, str | None]], target: list[str | None]) -> Counter:
    """(doc_id, n_features, weight, score, rank) of each document."""
    docs = [(i, *word_runs(t)) for i, t in rows]
    s, t = Counter(f for _, _, own in docs for f in own), Counter(f for x in target for f in word_runs(x)[1])
    size_s, size_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (size_s + 10_000) / ((s[b] + 1) * (size_t + 10_000)))) for b in range(10_000)]
    scored = []
    for i, n, own in docs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in own)
        scored.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    most = 5 * len(able) // 100
    return Counter((*r[:4], k + 1 if k < most else None) for k, r in enumerate(able)) + Counter(
        (*r[:4], None) for r in scored if r[4] < 20)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    words = ["Alpha", "BETA", "gamma", "über", "d9", " ", "e", "x" * 300, "y" * 5000]
    texts = [rng.choice(["", " ", "\n"]).join(rng.choice(words) + rng.choice([" ", "-", ", "]) for _ in range(rng.randrange(60)))
             for _ in range(150)]
    long = " ".join(rng.choice(words[:7]) for _ in range(200_000))
    return list(enumerate([*texts, None, "", "...", long], start=1)) + [(7, texts[6]), (None, texts[3])]


def test_resampling(spark, made_up, monkeypatch):
    target = [(1, made_up[0][1]), (2, "Alpha gamma alpha"), (3, None)]
    docs = spark.createDataFrame([(i, t, 0, "w") for i, t in made_up], "doc_id bigint, text string, rank int, w string")
    bench = spark.createDataFrame(target, "item_id bigint, text string")
    want = drawn_plainly(made_up, [t for _, t in target])
    for stretch in (resampling.STRETCH, 1000):
        monkeypatch.setattr(resampling, "STRETCH", stretch)
        got = resampling.importance(docs.repartition(5), bench).select("doc_id", "n_features", "weight", "score", "rank")
        assert Counter(map(tuple, got.collect())) == want
    drawn = resampling.resample(docs, bench)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in want if r[4]}
    assert resampling.importance(docs.limit(0), bench).count() == 0


def test_checksum_of_joined_strings():
    parts = [(b"", b"a"), (b"ab", b"c" * 70_000), (b"\xff\x00", b"")]
    left, right = (np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    assert resampling.joined(left, right, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]


def coded_plainly(rows: list[tuple], entries: int = 256) -> Counter:
    """(vec_id, code, error, label_error, codebooks_sha256) of each usable vector, by comparing all pairs."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    parts = np.stack([np.floor(np.array(r[1]) * 1024).astype(int).reshape(4, -1) for r in kept], axis=1)
    codes, errors, books = [], 0, []
    for own in parts:
        book = own[:entries].copy()
        for last in (False,) * 4 + (True,):
            apart = np.square(own[:, None] - book).sum(axis=2)
            code = apart.argmin(axis=1)
            for e in set(code.tolist()) if not last else ():
                book[e] = own[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + apart.min(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = defaultdict(int)
    for r, e in zip(kept, errors):
        by_label[r[2]] += int(e)
    return Counter((r[0], bytes(c[k] for c in codes).hex(), int(errors[k]), by_label[r[2]], digest) for k, r in enumerate(kept))


@pytest.mark.parametrize("size", [700, 90])
def test_vector_codes(spark, size):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((size, 8)).round(1)
    x[20:60] = x[5]  # equal entries and ties
    rows = [(i, v.tolist(), None if i % 3 else i % 4) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [None] + [1.0] * 7, 2), (903, [float("inf")] * 8, None), rows[7]]
    table = spark.createDataFrame([(*r, "e") for r in rows], "vec_id bigint, embedding array<double>, label int, error string")
    assert Counter(map(tuple, vector_codes.compress(table.repartition(3)).collect())) == coded_plainly(rows)


def test_vectors_from_codes(spark):
    rows = [(1, [0.5, 1.0, -2.0, 0.25], None), (2, [0.0, 0.0], None), (3, [], None)]  # shorter ones are filled up with zeros
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    model = vector_codes.fit(table)
    back = vector_codes.encode(table, model).select("vec_id", model.vectors("code").alias("v"), "error").collect()
    assert {r["vec_id"]: (r["v"], r["error"]) for r in back} == {1: (rows[0][1], 0), 2: ([0.0] * 4, 0), 3: ([0.0] * 4, 0)}
    assert vector_codes.compress(table.where("vec_id > 3")).count() == 0


def test_quality_scores(spark):
    rng = random.Random(6)
    words = ["river", "stone", "light", "garden", "winter", "seven", "paper", "and", "the", "of"]

    def text(good: bool) -> str:
        w = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        return " ".join(w) + "." if good else " ".join(x + rng.choice(["$$", "!!", "##"]) for x in w)

    rows = [(i, text(i % 4 > 0)) for i in range(800)] + [(800, None), (801, ""), (802, " \n"), (803, "river " * 200_000), (5, text(True))]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 2)] + [(801, None), (None, 1)], "doc_id bigint, quality int")
    score = {r[0]: r[1] for r in docs.select("doc_id", quality.fit(docs, labels).rate(docs["text"])).collect()}
    assert all((score[i] >= quality.LIKELY) == (i % 4 > 0) for i in range(1, 800, 2) if i != 5)
    assert score[800] == score[801] == score[802] == 0 and 0 <= score[803] <= 1
    untaught = quality.fit(docs, labels.limit(0))
    assert {r[0] for r in docs.where("doc_id < 9").select(untaught.rate(docs["text"])).collect()} == {0.5}


def test_pairs_of_measures_are_learned():
    """A label that depends on two measures together, and on neither alone."""
    x = np.random.default_rng(1).random((4000, 3))
    good = ((x[:, 0] > 0.5) != (x[:, 2] > 0.5)).astype(float)
    model = quality.train(x[:3000], good[:3000])
    assert (0, 2) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == good[3000:]).mean() > 0.95


def test_queries_over_a_folder(spark, sf0001):
    folder = sf0001
    docs = [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]
    bench = [r["text"] for r in queries.table(spark, folder, "benchmark").collect()]
    assert Counter(map(tuple, queries.benchmark_like_documents(spark, folder).collect())) == drawn_plainly(docs, bench)
    vectors = [tuple(r) for r in queries.table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert Counter(map(tuple, queries.compressed_vectors(spark, folder).collect())) == coded_plainly(vectors)
    scored = queries.quality_scores(spark, folder).collect()
    assert sorted(r["doc_id"] for r in scored) == sorted(d for d, _ in docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.3) for r in scored)
