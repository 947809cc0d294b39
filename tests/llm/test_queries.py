"""The text jobs over a whole folder, with their production parameters, against plain versions.

The tables hold nulls, a row that repeats, exact and near copies and one very
long text.  All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import queries, repeated_text

from . import brute

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _documents() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    words = ["".join(rng.choices(LETTERS, k=rng.randrange(2, 9))).capitalize() for _ in range(3000)]

    def prose(n: int) -> str:
        return "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(n))

    shared, long = prose(5), prose(24_000)  # the long text has over a million bytes
    own = [prose(rng.randrange(1, 60)) for _ in range(40)]
    texts = [*own, own[3], own[3] + " end", f"{own[4]}\n{shared}\n{own[5]}", f"{prose(3)}\n{shared}", long, long[500_000:503_000],
             None, "", "ação é ü", "12 34 --", None]
    rows = list(enumerate(texts, start=1))
    return [*rows, rows[6]]


@pytest.fixture(scope="module")
def documents():
    return _documents()


@pytest.fixture(scope="module")
def benchmark(documents):
    words = documents[9][1].split()
    return [(1, " ".join(words[:14]).upper()), (2, "ação É"), (3, None), (4, "--"), (5, "nowhere to be found"), (30, "Ação é")]


@pytest.fixture(scope="module")
def folder(spark, documents, benchmark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_repeated_lines(spark, folder, documents):
    got = Counter((r["doc_id"], r["text"]) for r in queries.without_repeated_lines(spark, folder).collect())
    want = brute.line_windows(sorted(set(documents), key=lambda r: r[0]), 3)
    twice = documents[-1][0]  # of a row that repeats, only the first keeps its lines
    assert {k: n for k, n in got.items() if k[0] != twice} == {(i, t): 1 for i, t in want.items() if i != twice}
    assert sum(n for (i, _), n in got.items() if i == twice) == 2 and got[(twice, want[twice])] >= 1


def test_repeated_bytes(spark, folder, documents):
    got = Counter(tuple(r) for r in queries.without_repeated_bytes(spark, folder).collect())
    assert got == Counter((i, *found) for (i, _), found in zip(documents, brute.repeats([t for _, t in documents], 200)))


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_order_of_long_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    texts = rng.integers(0, letters, (3000, 64)).astype(np.uint8)
    texts[500:900, :40] = texts[0, :40]
    group = np.sort(rng.integers(0, 5, len(texts)))
    order, common = repeated_text.deep_shallow(texts, group)
    rows = [(int(g), t.tobytes()) for g, t in zip(group, texts)]
    in_order = [rows[i] for i in order]
    assert in_order == sorted(rows)
    for (g, a), (h, b), n in zip(in_order, in_order[1:], common[1:].tolist()):
        assert n == (-1 if g != h else len(os.path.commonprefix([a, b])))


def test_benchmark_hits(spark, folder, documents, benchmark):
    got = Counter(tuple(r) for r in queries.benchmark_hits(spark, folder).collect())
    plain = brute.benchmark([t for _, t in documents], benchmark, 10)
    assert got == Counter((i, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0)
                          for (i, _), (n, hit, items) in zip(documents, plain))
    assert sum(n for r, n in got.items() if r[-1]) >= 2


def test_near_copies(spark, folder, documents):
    got = {tuple(r) for r in queries.near_copies(spark, folder).collect()}
    assert got == {(i, f"{f:016x}", top) for i, (f, top) in brute.groups(sorted(set(documents), key=lambda r: r[0]), 3).items()}


def test_packed_sequences(spark, folder, documents):
    whole = Tokenizer.from_file(queries.vocabulary())
    want = Counter()
    for i, text in documents:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), 4096)):
            want[(i, k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))] += 1
    rows = queries.packed_sequences(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    bins = defaultdict(int)
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == bins[r["sequence_id"]]
        bins[r["sequence_id"]] += r["length"]
    assert max(bins.values()) <= 4096 and len(bins) <= -(-sum(bins.values()) // 4096) + 1


def test_archived_pages_and_their_text(spark, tmp_path):
    article = "".join(f"<p>Paragraph {k} tells of   rivers &amp; hills.</p>" for k in range(40))
    page = f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1>{article}</article><footer>Imprint</footer></body></html>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, "http://b.example/", "<p>short</p>"),
            (4, "http://b.example/", "<p>short</p>"), (5, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {tuple(r)[:5] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response",
                    2 if i == 1 else None) for i, _, h in rows}
    text = "\n".join(["Title", *(f"Paragraph {k} tells of rivers & hills." for k in range(40))])
    want = {1: text, 2: text, 3: "short", 4: "short", 5: ""}
    assert {tuple(r) for r in queries.page_texts(spark, str(tmp_path)).collect()} == {(i, u, want[i], len(want[i])) for i, u, _ in rows}


def test_nearest_vectors(spark, tmp_path):
    x = np.random.default_rng(5).standard_normal((600, 16)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 16)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = defaultdict(dict)
    for r in queries.nearest_vectors(spark, str(tmp_path)).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 600, 20))
    right = 0
    for q, own in found.items():
        score = x @ x[q]
        assert sorted(own) == list(range(1, 21)) and q not in {v for v, _ in own.values()}
        assert all(s == pytest.approx(score[v], rel=1e-12, abs=1e-12) for v, s in own.values())
        best = [int(i) for i in np.argsort(-score) if i != q][:20]
        right += len({v for v, _ in own.values()} & set(best))
    assert right >= 0.9 * 20 * len(found)


def test_predicted_languages(spark, sf0001):
    labelled = {r["doc_id"]: (r["text"], r["lang"]) for r in queries.table(spark, sf0001, "documents").collect()}
    rows = queries.predicted_languages(spark, sf0001).collect()
    assert {r["doc_id"] for r in rows} == set(labelled) and len(rows) == len(labelled)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in labelled[r["doc_id"]][0] or ""):
            assert r["lang_pred"] == "und"
    judged = [r["lang_pred"] == labelled[r["doc_id"]][1] for r in rows if r["held_out"] and labelled[r["doc_id"]][1]]
    assert sum(judged) >= 0.9 * len(judged) > 0
