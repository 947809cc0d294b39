"""Each text operator against a plain version, on few rows with nulls, ties and repeats.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorflow.llm import (decontaminate, html_text, language_id, line_dedup, packing, pseudonyms, repeated_text, simhash,
                            vector_search, warc)

from . import brute

DOCS = "doc_id bigint, text string, covered string, row string"  # extra columns with names used inside the operators


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "c", "r") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma", "Über", "delta9", "x-y", "epsilon"]
    lines = [" ".join(rng.choice(words) for _ in range(9)) for _ in range(30)]
    made = ["\n".join(rng.choice(lines[k:k + 12]) for _ in range(rng.randrange(1, 14))) for k in range(18) for _ in range(2)]
    run = "\n".join(lines[:6])
    return list(enumerate([*made, run, run, f"new\n{run}\n\nend", None, "", "a", "...", "z" * 700, None], start=1))


def test_repeated_lines(spark, texts):
    out = line_dedup.remove_repeated_lines(_docs(spark, texts))
    assert out.columns == ["doc_id", "text", "covered", "row"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == brute.line_windows(texts, 3)


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_bytes(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    found = {r["doc_id"]: r["found"] for r in repeated_text.remove_repeats(_docs(spark, texts), 40).collect()}
    for (doc, _), (n, removed, spans, digest) in zip(texts, brute.repeats([t for _, t in texts], 40)):
        f = found[doc]
        assert (f["n_bytes"], sum(s["end"] - s["start"] for s in f["spans"]), len(f["spans"])) == (n, removed, spans)
        assert f["kept_sha256"] == digest == hashlib.sha256(f["kept"]).hexdigest()


def test_benchmark_passages(spark, texts):
    items = [(1, texts[0][1]), (2, "Alpha beta"), (3, None), (4, "!!"), (None, "gamma gamma")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want = brute.benchmark([t for _, t in texts], items, 10)
    for most in (decontaminate.BROADCAST_WORDS, 20):  # at once, and in several passes
        found = {r["doc_id"]: r for r in decontaminate.find_benchmark(_docs(spark, texts), bench, broadcast_words=most).select(
            "row.doc_id", "found.*", decontaminate.n_hit(F.col("found")).alias("n_hit")).collect()}
        assert [(found[d]["n_words"], found[d]["n_hit"], found[d]["items"]) for d, _ in texts] == want
    kept = decontaminate.decontaminate(_docs(spark, texts), bench)
    assert {r["doc_id"] for r in kept.collect()} == {d for (d, _), w in zip(texts, want) if not w[1]}
    cut = decontaminate.decontaminate(_docs(spark, [(1, "one, Alpha beta! two")]), bench, "spans")
    assert cut.first()["text"] == "one, ! two"


def test_near_copies(spark, texts):
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_copies(_docs(spark, texts)).collect()}
    assert got == brute.groups(texts, 3)
    kept = simhash.keep_one_of_each(_docs(spark, texts)).collect()
    assert {r["doc_id"] for r in kept} == {c for _, c in got.values()}


def test_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole = packing.ChunkIds(path)
    rows = packing.packed_documents(_docs(spark, texts), path, length=64, with_ids=True).collect()
    for doc, text in texts:
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        ids = whole.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for r in own for i in r["ids"]] == ids and all(r["length"] == 64 for r in own[:-1])
    bins = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 64 and len(bins) <= 1.1 * sum(bins.values()) / 64 + 1
    assert sorted(packing.fullest({5: 2, 4: 3, 3: 1}, 12)) == [3, 4, 5] or sum(packing.fullest({5: 2, 4: 3, 3: 1}, 12)) == 12


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 8)).round(2)
    x[50:150] = x[7]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), 20, recall=1.0).collect()
    hits = 0
    for q in range(0, 400, 20):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        score = (x * x[q]).sum(axis=1)
        want = [int(i) for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(s == pytest.approx(score[i]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(want))
    assert hits >= 0.9 * 400 and {r["query_id"] for r in got} == set(range(0, 400, 20))


def test_nearest_vectors_of_a_small_cluster(spark):
    """A query whose own leaf holds few vectors goes on to others."""
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal((300, 4)) + [9, 0, 0, 0], rng.standard_normal((5, 4)) / 9 + [0, 90, 0, 0]])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 8 = 0"), 20, recall=0.05).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(0, 305, 8), 20)


def test_archives(spark):
    big = "<p>" + "é" * 600
    rows = [(1, "http://a.example/x y", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    folder = warc.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark, folder).collect()}
    for page, _, html in rows:
        raw = (html or "").encode()
        kind, to = ("revisit", 2) if page == 1 else ("response", None)
        assert got[page] == (len(raw), hashlib.sha1(raw).hexdigest(), kind, to)
    found = warc.read_warc(spark, folder).where("record_type = 'revisit'")
    assert [r["target_uri"] for r in found.collect()] == ["http://a.example/x%20y"]


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>x</script></head><body><nav><a>Menu</a></nav><article><h1>Head &amp; %d</h1>"
            "<p>One  <b>two</b>\nthree</p><div class='comments'><p>Nice!</p></div></article><footer>F</footer></body></html>")
    rows = [(k, "http://h.example/", page % k) for k in range(3)] + [(8, None, None), (9, "x", "")]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r["page_id"]: r["text"] for r in out.select("row.page_id", "text").collect()}
    assert got == {k: f"Head & {k}\nOne two three" for k in range(3)} | {8: "", 9: ""}


def test_page_text_of_other_layouts():
    """Pages without an article element, and names that only say what else the page has."""
    plain = ("<body class='home with-sidebar'><header>Site</header><div id=menu>Home</div><div class=content><h1>Head</h1>"
             "<p>Text &lt;1&gt;</div><div class=sidebar>Popular</div><div id='comments'>Nice</div><footer>F</footer>")
    marked = ("<main class='has-sidebar sidebar-left'><article class='post no-comments'><header><h1>Head</h1></header>"
              "<p>Text &lt;1&gt;</p><aside>More</aside></article><article class='comment-body'>Nice</article></main>")
    for page in (plain, marked):
        assert html_text.main_text(page, None) == "Head\nText <1>"


def test_page_text_after_drawings():
    """A drawing closed in its own tag hides no text; one with a closing tag hides only what it holds."""
    page = ("<body><p>One <svg class='a>b'/> two</p><svg viewBox='0 0 1 1'><text>Drawn</text></svg><p>Three</p>"
            "<svg-icon name='x'></svg-icon><svg/><p>Four</p>")
    assert html_text.main_text(page, None) == "One two\nThree\nFour"


def _wrapped(pages):
    """Main text of each page, with a wrapper learned in two parts from all."""
    halves = [None, None]
    for i, page in enumerate(pages):
        halves[i % 2] = html_text.generalised(halves[i % 2], html_text.page_items(html_text.tokens(page)))
    a, b = halves
    wrapper = html_text.generalised(a, b["items"], b["pages"], b["groups"])
    return [html_text.main_text(page, wrapper) for page in pages]


def test_page_text_that_one_page_has():
    """Only a text that several different pages share is layout."""
    page = "<body><div>Welcome</div><h1>Head %d</h1>%s<div>Text %d</div>"
    pages = [page % (i, "<blockquote>Quote</blockquote>" if i == 2 else "", i) for i in range(6)]
    assert _wrapped(pages) == [f"Head {i}\n{'Quote' * (i == 2)}\nText {i}".replace("\n\n", "\n") for i in range(6)]
    assert _wrapped(pages[:1] * 5) == ["Welcome\nHead 0\nText 0"] * 5


def test_page_text_under_telling_names():
    """A form around the page, a heading's id or a part of a class name rules no text out."""
    body = "<h2 id='related-work'>Head {0}</h2><p>A long text {0}</p><section id='related-work'><p>More {0}</p></section>"
    side = "<div class='related-posts'><a>Other {0}</a></div><div class='site-footer'>Imprint {0}</div>"
    want = [f"Head {i}\nA long text {i}\nMore {i}" for i in range(4)]
    for layout in ("<form><main>{}</main>{}</form>", "<form><div>{}</div>{}</form>",
                   "<main><div class='elementor-widget'>{}</div></main>{}", "<div class='elementor-widget'>{}</div>{}"):
        pages = [f"<body>{layout.format(body, side)}".format(i) for i in range(4)]
        assert _wrapped(pages) == want, layout
        assert [html_text.main_text(p, None) for p in pages] == want, layout


def test_page_text_by_vote():
    """What most pages of a host take for comments is no article text on a page with hardly any other text."""
    page = "<body><div>{}</div><div class='comment-list'><p>Reader {}</p></div>"
    pages = [page.format(f"A text of some length {i}", i) for i in range(4)] + [page.format("Hi", "with much more to say")]
    assert html_text.main_text(pages[4], None) != "Hi"
    assert _wrapped(pages)[4] == "Hi"


def test_pseudonyms(spark):
    card = "4111 1111 1111 1111"  # a well-known test number
    rows = [(1, f"Card {card}, born 1980-02-29."), (2, f"again {card}; 31.02.2020, 4111 1111 1111 1112"), (3, None), (4, "")]
    got = {r["row"]["doc_id"]: (r["row"]["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(_docs(spark, rows), "k").collect()}
    new = got[1][0][5:24]
    digits = [int(c) for c in new if c != " "]
    assert new != card and sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0
    assert got[2] == (f"again {new}; 31.02.2020, 4111 1111 1111 1112", 1) and got[1][1] == 2
    assert got[3] == (None, 0) and got[4] == ("", 0)


def test_pseudonyms_of_more_notations(spark):
    """Dates in all notations, account, social security and national phone numbers; all made up or published examples."""
    found = ["12/31/1985", "31/12/1985", "1985-12-31", "1985-12-31T08:00", "December 31, 1985", "31. Dezember 1985", "31st December 1985",
             "31 de diciembre de 1985", "31 Dec 1985", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034 BIC",
             "219-09-9999", "(555) 123-4567", "555-123-4567", "030 1234567", "01 23 45 67 89", "0171/1234567"]
    stay = ["13/31/1985", "February 30, 1985", "DE88 3704 0044 0532 0130 00", "000-12-3456", "0.1234567890", "12 345", "2024-12-31x"]
    rows = [(i, f"on {t}, and") for i, t in enumerate(found + stay)]
    got = {r["row"]["doc_id"]: (r["row"]["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(_docs(spark, rows), "k").collect()}
    for i, text in rows:
        assert (got[i][0] != text, got[i][1]) == ((True, 1) if i < len(found) else (False, 0)), (text, got[i])
    new = [got[i][0][3:-5] for i in range(len(found))]
    day = date.fromisoformat(new[2])
    assert new[3] == f"{day}T08:00" and new[4] == f"{day:%B} {day.day}, {day.year}" and new[8] == f"{day.day} {day:%b} {day.year}"
    assert new[1] == f"{day:%d/%m/%Y}" and new[0] == (f"{day:%m/%d/%Y}" if day.day > 12 else new[1])
    for iban in (new[9], new[10], new[11][:-4]):
        code = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def test_language(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ie"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(20)), lang) for i, (lang, s) in
            enumerate([*syllables.items()] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 80 or doc_id >= 900"))
    got = {r["doc_id"]: r for r in docs.select("doc_id", "lang", model.predict(F.col("text")).alias("p")).collect()}
    assert np.mean([got[i]["p"]["lang"] == got[i]["lang"] for i in range(80, 120)]) >= 0.95
    assert all(tuple(got[i]["p"]) == ("und", 0.0) for i in (900, 901))


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels, languages: len(set(labels)))
    docs = spark.range(140).selectExpr("id as doc_id", "'some text' as text", "concat('l', id % 70) as lang")
    model = language_id.fit(docs)
    assert model.languages == sorted(f"l{i}" for i in range(70)) and model.net == 70


def test_wanted_languages(spark):
    rows = [(i, ("kalomi loka mika " if i % 2 else "schung ieung schie ") * 9, "aa" if i % 2 else "bb") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12", None)], "doc_id bigint, text string, lang string")

    def kept(table, wanted=None):
        return {r["doc_id"] for r in corpus_pipeline.in_known_language(spark, table, "", wanted).collect()}

    assert kept(docs) == set(range(60))
    assert kept(docs, ["aa"]) == set(range(1, 60, 2))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == set(range(60))


def test_empty_tables(spark, texts):
    none = _docs(spark, [])
    bench = spark.createDataFrame([], "item_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    for out in (line_dedup.remove_repeated_lines(none), repeated_text.remove_repeats(none), simhash.near_copies(none),
                decontaminate.find_benchmark(none, bench), pseudonyms.pseudonymise(none, "k"), packing.packed_documents(none, path),
                vector_search.nearest(vectors, vectors), none.select(language_id.fit(none.withColumn("lang", F.lit("x"))).predict(F.col("text"))),
                html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert out.count() == 0
