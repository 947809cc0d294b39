"""Repeated and null ids, archives of other writers, shared headings and varied hosts: input that is easily lost.

All texts, pages and archives here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sensorflow.llm import decontaminate, html_text, packing, pseudonyms, simhash, vector_search, warc
from sensorflow.session import run_dir

A, B = "one two three four five six seven", "eight nine ten eleven twelve thirteen fourteen"


def test_one_id_with_two_texts(spark):
    """A text goes only if the same text, or a near-copy, stays under another id."""
    rows = [(1, A), (2, A), (2, B), (3, B), (None, B), (None, "apart from all others"), (4, A), (4, A), (5, None), (6, ""), (1, A)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, `a.b` int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r[0], r[1]) for r in kept.collect()) == Counter([(1, A), (1, A), (2, B), (None, "apart from all others"), (5, None)])


def test_large_ids_beside_null_ones(spark):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, "a b"), (None, "c"), (big + 1, None)], "doc_id bigint, text string").coalesce(1)
    rows = packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)).collect()
    assert {r["doc_id"] for r in rows} == {big, None, big + 1}


@pytest.mark.parametrize("seed", range(5))
def test_fullest_combination(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(1, 30) for _ in range(9)]
    room = rng.randrange(5, 70)
    sums = {0}
    for s in sizes:
        sums |= {x + s for x in sums if x + s <= room}
    found = packing.fullest(dict(Counter(sizes)), room)
    assert sum(found) == max(sums) and not Counter(found) - Counter(sizes)


def test_benchmark_item_with_an_empty_id(spark):
    docs = spark.createDataFrame([(1, "alpha beta")], "doc_id bigint, text string")
    bench = spark.createDataFrame([("", "alpha"), (None, "beta"), ("x", "beta")], "item_id string, text string")
    assert decontaminate.find_benchmark(docs, bench).first()["found"]["items"] == ["", "x"]


def test_vectors_of_two_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(3 if i < 30 else 5).tolist()) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id in (1, 40)"), 4, recall=1.0).collect()
    for q, own in ((1, range(30)), (40, range(30, 50))):
        best = sorted((-float(np.dot(rows[q][1], rows[i][1])), i) for i in own if i != q)[:4]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in best]


def _record(kind: str, body: bytes, uri: str) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {uri}\r\nContent-Type: application/http; msgtype=response\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_archives_of_other_writers(spark):
    """Several records in a gzip member, several members, and no compression; payloads that nobody wants are passed over."""
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    bodies = [b"first", bytes(range(256)) * 9000, b"", b"last\r\n\r\n"]
    records = [_record("response" if k != 1 else "metadata", http + b, f"http://h/{k}") for k, b in enumerate(bodies)]
    folder = run_dir(spark, "test-warc").removeprefix("file:")
    os.makedirs(folder)
    for name, data in (("one.warc.gz", gzip.compress(b"".join(records))), ("each.warc.gz", b"".join(map(gzip.compress, records))),
                       ("plain.warc", b"".join(records))):
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)
        got = warc.read_warc(spark, f"{folder}/{name}").collect()
        assert [(r["target_uri"], bytes(r["payload"])) for r in got] == [(f"http://h/{k}", b) for k, b in enumerate(bodies)]
        few = warc.read_warc(spark, f"{folder}/{name}").where("record_type = 'response'").collect()
        assert [r["payload_bytes"] for r in few] == [len(b) for k, b in enumerate(bodies) if k != 1]
    cut = warc.Members(io_file(gzip.compress(b"".join(records))[:-2000]))
    assert [f["warc-target-uri"] for f, _ in cut][:2] == ["http://h/0", "http://h/1"]


def io_file(data: bytes):
    """A file in memory with the size() that archives are read by."""
    file = io.BytesIO(data)
    return type("File", (), {"seek": staticmethod(file.seek), "read": staticmethod(file.read), "size": staticmethod(lambda: len(data))})


def test_s3_folders_as_spark_names_them(monkeypatch):
    asked = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Fs", (), {"from_uri": staticmethod(lambda uri: asked.append(uri) or (None, uri))}))
    for uri in ("s3a://b/x", "s3n://b/x", "s3://b/x", "file:///s3a://x"):
        warc._store(uri)
    assert asked == ["s3://b/x"] * 3 + ["file:///s3a://x"]


def _recipe(k: int) -> str:
    return (f"<html><body><div><a href=/>Home</a><a href=/all>All recipes</a></div><div><h1>Dish {k}</h1><h2>Ingredients</h2>"
            f"<p>{k} eggs and {k * 7} grams of flour, mixed well</p><h2>Method</h2><p>Bake for {k * 3} minutes until it is done.</p></div>"
            "<div>All rights reserved</div></body></html>")


def _learned(pages: list[str]) -> dict:
    wrapper = None
    for page in pages:
        wrapper = html_text.generalised(wrapper, html_text.page_items(html_text.tokens(page)))
    return wrapper


@pytest.mark.parametrize("n", [1, 3, 12, 60])
def test_shared_headings_stay(n):
    pages = [_recipe(k) for k in range(1, n + 1)]
    text = html_text.main_text(pages[0], _learned(pages)).split("\n")
    body = ["Dish 1", "Ingredients", "1 eggs and 7 grams of flour, mixed well", "Method", "Bake for 3 minutes until it is done."]
    assert [x for x in text if x in body] == body
    assert n < 3 or text == body  # what pages share around the varying text is layout


def test_wrappers_of_varied_pages_stay_small():
    """No two pages are built alike; the wrapper of many is no larger than that of some, and the texts stay whole."""
    rng = random.Random(2)
    tags = ["section", "ul", "table", "blockquote", "pre", "figure", "dl", "h3", "p", "div"]

    def page(k: int) -> str:
        parts = "".join(f"<{t}>text {k} {i}</{t}>" for i, t in enumerate(rng.choices(tags, k=rng.randrange(10, 40))))
        return f"<html><body><nav>menu</nav><article><h1>Title {k}</h1>{parts}</article></body></html>"

    pages = [page(k) for k in range(600)]
    some, many = _learned(pages[:150]), _learned(pages)
    assert len(many["items"]) <= 1.3 * len(some["items"])
    for k in (0, 300, 599):
        text = html_text.main_text(pages[k], many)
        assert text.startswith(f"Title {k}\ntext {k} 0") and text.count("\n") == pages[k].count(f"text {k} ")


def test_more_date_notations(spark):
    dates = ["31-12-1985", "1985/12/31", "sept. 3, 2001", "5 mai 2020", "5. Mai 2020", "31/12/1985"]
    docs = spark.createDataFrame([(i, f"born {d} here") for i, d in enumerate(dates)], "doc_id bigint, text string")
    new = [r["row"]["text"][5:-5] for r in pseudonyms.pseudonymise(docs, "k").orderBy("row.doc_id").collect()]
    assert all(a != b for a, b in zip(dates, new))
    assert new[0].replace("-", "/") == new[5] and new[1].split("/")[::-1] == new[5].split("/")  # one day in three notations
    french, german = pseudonyms.MONTHS[4], pseudonyms.MONTHS[3]
    assert new[3].split()[1] in french and new[4].split()[1].lower() in german


def test_permutation_of_a_small_format(spark):
    """Every three-digit number is the pseudonym of exactly one."""
    rows = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') as n")
    new = {r[0] for r in rows.select(pseudonyms.permuted(rows["n"], pseudonyms.DIGITS, "k", "t")).collect()}
    assert new == {f"{i:03}" for i in range(1000)}


def test_whole_pipeline(spark, sf0001):
    """Every stage hands on whole documents, and each kept one is packed to its last token."""
    docs = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert 0.5 * len(docs) < len({r["doc_id"] for r in rows}) < len(docs) and {r["doc_id"] for r in rows} <= docs
    pieces = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == pieces.get(r["doc_id"], 0)
        pieces[r["doc_id"]] = r["start"] + r["length"]
