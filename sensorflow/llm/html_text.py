"""Extract the main text of web pages with wrappers learned from each host's own pages.

A wrapper is a regular expression without unions over the tags of a host's
pages.  It starts as one page and is aligned with every other: tags that only
some pages have become optional, runs of alike tags become a repeated group,
and texts that differ become slots.  A text that never differs and that several
different pages share is part of the layout.  Each page votes on which slots
hold article text, by where its text stands; a page's main text is what fills
the slots that most pages take for the article.  Shared texts between its varying
texts, such as the headings of a recipe, belong to the article.

A wrapper keeps what more than a small share of the pages have, so it stays
small on a host of any size and variety.  Parts that it doesn't know keep the text
that their own page takes for the article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""  # closed in itself
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]+)""", re.I)

# Elements that run on within a block of text; all others begin a new block.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i ins kbd label mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}
ASIDE = set("nav aside footer menu dialog button head".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in a class, id or role that hint at a part of a page without article text.
ASIDE_NAMES = set("ad ads adbox advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "disqus footer menu nav navbar navigation newsletter notice pager popup promo related replies "
                  "respond share sharing sidebar social sponsor sponsored subscribe widget".split())
# Of these, words that say so without any doubt if they are the whole name.
PLAIN_NAMES = set("ad ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu "
                  "nav navbar navigation replies respond sidebar".split())
# Names such as "with-sidebar" tell what else a page has; those of the whole page tell nothing of its text.
STATE_NAME = re.compile(r"(?<![\w-])(?:with|without|has|no)[_-][\w-]+")
WHOLE_PAGE = {"html", "body", "main"}
# Tokens that open or close no part of a page.
_PLAIN = {"#", "p", "/p"} | VOID | INLINE | {f"/{x}" for x in INLINE}
LONGEST_GROUP = 8
# So many different pages share a text that is layout.
SEVERAL = 3
# A wrapper may forget what at most one in so many pages has.
RARE = 16
# Wrappers held at once by a task that learns them.
HELD = 5000


def tokens(page: str | None) -> list[tuple[str, str]]:
    """(kind, text): ``#`` and a decoded text, or an opening or closing tag with the telling words of its names.

    A word that is a whole name in PLAIN_NAMES ends in an exclamation mark.
    """
    out, at, page = [], 0, page or ""

    def text(until: int) -> None:
        if (part := page[at:until]) and (decoded := html.unescape(part)).strip():
            out.append(("#", decoded))
        elif part and out and out[-1][0] == "#":
            out[-1] = ("#", out[-1][1] + " ")

    for m in TOKEN.finditer(page):
        text(m.start())
        at = m.end()
        name, closing, rest = (m[3] or m[6] or "").lower(), m[2] or m[5], m[4] or m[7] or ""
        if name:
            named = " ".join(NAMED.findall(rest)).lower() if rest and name not in WHOLE_PAGE | HEADINGS else ""
            whole = STATE_NAME.sub("", named).split() if named else []
            marks = {x for w in whole for x in re.split("[_-]+", w) if x in ASIDE_NAMES}
            marks = sorted(f"{x}!" if x in PLAIN_NAMES and x in whole else x for x in marks)
            out.append((f"/{name}" if closing else ".".join((name, *marks)), ""))
    text(len(page))
    return out


OUT, DOUBTFUL, IN = -1, 1, 2


def in_article(page: list[tuple[str, str]]) -> list[int]:
    """Whether each token stands in article text: OUT, IN, or DOUBTFUL for text under a single telling word.

    Out is what stands outside the article element, if there is one, and in side
    parts.  A form, a header or a telling word says nothing if little text is
    left without it.  Otherwise a word needs a second sign: another telling word,
    mostly links, or a place apart from the rest of the text.
    """
    has = any(k.split(".")[0] in ARTICLE for k, _ in page)
    outside = frozenset({"outside!"} if has else ())
    stack, spans, over, linked = [], [], [], False
    # lengths of text by (marks over it, start of the outermost part with a telling word) and whether it is a link
    weight: dict[tuple[tuple[frozenset, int], bool], int] = {}
    for i, (kind, text) in enumerate(page):
        if kind in _PLAIN:
            if kind in ("a", "/a"):
                linked = kind == "a"
        elif kind[0] == "/":
            at = max((n for n, x in enumerate(stack) if x[0] == kind[1:]), default=None)
            if at is not None:
                spans += [(x[2], i, x[0]) for x in stack[at:]]
                del stack[at:]
        else:
            name, *words = kind.split(".")
            marks, part = stack[-1][1] if stack else (outside, -1)
            if name in ARTICLE:
                marks -= outside
            if name in ASIDE:
                marks |= {f"{name}!"}
            elif name == "form" or name == "header" and (not has or outside <= marks):
                marks |= {f"<{name}"}
            if words:
                marks, part = marks.union(words), i if part < 0 else part
            stack.append((name, (marks, part), i))
        over.append(stack[-1][1] if stack else (outside, -1))
        if text:
            key = over[-1], linked
            weight[key] = weight.get(key, 0) + len(text.strip())
    spans += [(x[2], len(page), x[0]) for x in stack]

    # marks that nearly all text stands under say nothing
    open_: dict[frozenset, int] = {}
    for ((marks, _), link), n in weight.items():
        if not link and not any(x[-1] == "!" for x in marks):
            open_[marks] = open_.get(marks, 0) + n
    void: set[str] = set()
    while sum(n for m, n in open_.items() if m <= void) * 5 < sum(open_.values()):
        left = {x for m in open_ for x in m} - void
        void.add(max(sorted(left), key=lambda x: sum(n for m, n in open_.items() if x in m)))

    verdict = {}
    for key in set(over):
        own = key[0] - void
        menu = weight.get((key, True), 0) > weight.get((key, False), 0)
        sure = menu or len(own) > 1 or any(x[-1] == "!" or x[0] == "<" for x in own)
        verdict[key] = IN if not own else OUT if sure else DOUBTFUL
    out = [verdict[m] for m in over]
    if DOUBTFUL in out:
        total = [0]  # text under no mark, up to each token
        for (_, text), how in zip(page, out):
            total.append(total[-1] + (len(text.strip()) if how == IN else 0))
        # the smallest part with most of it; an article is never cut into parts
        most = [(b - a, a, b) for a, b, name in spans
                if (name in ARTICLE or not has) and (total[b] - total[a]) * 5 >= total[-1] * 4]
        _, a, b = min(most, default=(0, 0, len(page)))
        out = [OUT if how == DOUBTFUL and not a <= i < b else how for i, how in enumerate(out)]
    return out


# An item of a wrapper: [kinds of a tag, text or repeated group; optional; text if always the same; for how many more
# texts it is in the article than not; tokens of the page; checksums of up to SEVERAL different pages with this text;
# in how many pages it can have been at most]
Item = list


def folded(items: list[Item], groups: set[str]) -> list[Item]:
    """``items`` with repeated runs, and runs that are known to repeat, as one item each."""
    for size in range(1, LONGEST_GROUP + 1):
        kinds = [x[0] for x in items]
        known = {tuple(g.split(" ")) for g in groups if g.count(" ") == size - 1} if size > 1 else set()
        starts = {g[0] for g in known}
        if starts.isdisjoint(kinds) and not any(map(str.__eq__, kinds, kinds[size:])):
            continue
        out, i = [], 0
        while i < len(items):
            n, kind = 1, kinds[i]
            if i + size < len(kinds) and kinds[i + size] == kind and (size > 1 or kind[0] == "("):
                run = kinds[i:i + size]
                while kinds[i + n * size:i + (n + 1) * size] == run:
                    n += 1
            if n == 1 and not (kind in starts and tuple(kinds[i:i + size]) in known):
                out.append(items[i])
                i += 1
                continue
            if size > 1:
                groups.add(" ".join(kinds[i:i + size]))
                kind = f"({'_'.join(kinds[i:i + size])})"
            part = items[i:i + n * size]
            out.append([kind, all(x[1] for x in part), None, sum(x[3] for x in part), [t for x in part for t in x[4]], [], max(x[6] for x in part)])
            i += n * size
        items = out
    return items


def page_items(page: list[tuple[str, str]], inside: list[int] | None = None) -> list[Item]:
    """A page as a wrapper of its own; the fifth field lists the tokens that an item stands for."""
    inside = in_article(page) if inside is None else inside
    own = [crc32(" ".join("".join(t for _, t in page).split()).encode("utf-8", "replace"))]  # equal pages count once
    return [[k, False, " ".join(t.split()), 1 if a > 0 else -1, [i], own, 1] if k == "#" else [k, False, None, 0, [i], [], 1]
            for i, ((k, t), a) in enumerate(zip(page, inside)) if k.strip("/") not in INLINE]


def aligned(a: list[Item], b: list[Item]) -> list[tuple[str, int, int, int, int]]:
    """Which runs of two wrappers match."""
    left, right = [x[0] for x in a], [x[0] for x in b]
    if left == right:
        return [("equal", 0, len(a), 0, len(b))]
    return SequenceMatcher(None, left, right, autojunk=False).get_opcodes()


def both(x: Item, y: Item) -> Item:
    """The item that stands for two aligned ones."""
    same = x[2] == y[2]
    pages = x[5] if x[5] == y[5] else sorted({*x[5], *y[5]})[:SEVERAL]
    return [x[0], x[1] or y[1], x[2] if same else None, x[3] + y[3], [], pages if same else [], x[6] + y[6]]


def generalised(wrapper: dict | None, items: list[Item], pages: int = 1, groups: set[str] | None = None) -> dict:
    """The wrapper that fits all its pages so far and also ``items``."""
    before = wrapper["pages"] if wrapper else 0
    groups = set(groups or ()) | set(wrapper["groups"] if wrapper else ())
    items = folded(items, groups)
    if not wrapper:
        merged = items
    else:
        merged = []
        old = wrapper["items"] if groups == set(wrapper["groups"]) else folded(wrapper["items"], groups)
        runs = aligned(old, items)
        for how, a, b, c, d in runs:
            if how == "equal":
                merged += map(both, old[a:b], items[c:d])
            else:  # no union: what one side lacks is optional
                for part, others in ((old[a:b], pages), (items[c:d], before)):  # the others may have forgotten it
                    merged += [[x[0], True, x[2], x[3], [], x[5], x[6] + others // RARE] for x in part]
        merged = merged if len(runs) == 1 else folded(merged, groups)
        merged = [x for x in merged if not x[1] or x[6] > (before + pages) // RARE]
        named = {x[0] for x in merged}
        groups = {g for g in groups if f"({g.replace(' ', '_')})" in named}
    return {"items": [[*x[:4], [], *x[5:]] for x in merged], "groups": sorted(groups), "pages": before + pages}


def smallest_part(page: list[tuple[str, str]], texts: set[int]) -> tuple[int, int]:
    """First token and end of the smallest element below the body with at least four fifths of the given texts.

    Without such an element it is the stretch from the first to the last of them, and without texts the whole page.
    """
    total = [0]
    for i, (_, text) in enumerate(page):
        total.append(total[-1] + (len(text.strip()) if i in texts else 0))
    best, stack = None, []
    for i, (kind, _) in enumerate(page):
        if kind in _PLAIN or kind.strip("/") in ("html", "body"):
            continue
        if kind[0] != "/":
            stack.append((kind.split(".")[0], i))
        elif kind[1:] in (x[0] for x in stack):
            while stack:
                name, start = stack.pop()
                if total[-1] and (total[i] - total[start]) * 5 >= total[-1] * 4 and (best is None or i - start < best[1] - best[0]):
                    best = start, i
                if name == kind[1:]:
                    break
    return best or (min(texts, default=0), max(texts, default=len(page)) + 1)


def main_text(page: str | None, wrapper: dict | None) -> str:
    """The blocks of text that fill article slots of the wrapper, one to a line."""
    found = tokens(page)
    inside = in_article(found)
    items = page_items(found, inside)
    keep = {i for i, how in enumerate(inside) if how != OUT}
    if wrapper:
        has_article = any(k.split(".")[0] in ARTICLE for k, _ in found)
        items, slots = folded(items, set(wrapper["groups"])), wrapper["items"]
        filled = [(slot, {i for i in item[4] if found[i][0] == "#"}) for how, a, b, c, d in aligned(slots, items) if how == "equal"
                  for slot, item in zip(slots[a:b], items[c:d])]
        # a text that several pages share is layout if it stands neither in an article beyond doubt nor amid varying text
        shared = {i for slot, texts in filled if len(slot[5]) >= SEVERAL for i in texts if not has_article or inside[i] == DOUBTFUL}
        start, end = smallest_part(found, {i for i in keep - shared if found[i][1]}) if shared else (0, 0)
        for slot, texts in filled:
            if any(i in shared and not start <= i < end for i in texts) or slot[3] < 0 and texts <= keep:
                keep -= texts
            elif slot[3] > 0 and not texts & keep:
                keep |= texts
    blocks = [""]
    for i, (kind, text) in enumerate(found):
        if kind == "#" and i in keep:
            blocks[-1] += text
        elif kind.strip("/") == "br":
            blocks[-1] += " "
        elif kind.strip("/").split(".")[0] not in INLINE and kind != "#":
            blocks.append("")
    return "\n".join(b for x in blocks if (b := " ".join(x.split())))


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrappers of the pages in one partition."""
    wrappers: dict[str, dict] = {}

    def out() -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    for pdf in batches:
        for host, page in zip(pdf["host"], pdf["html"]):
            wrappers[host] = generalised(wrappers.get(host), page_items(tokens(page)))
            if len(wrappers) > HELD:
                yield out()
                wrappers.clear()
    yield out()


def _join_wrappers(pdf: pd.DataFrame) -> pd.DataFrame:
    """One wrapper of a host from those of several partitions."""
    total = None
    for text in sorted(pdf["wrapper"]):
        part = json.loads(text)
        total = generalised(total, part["items"], part["pages"], part["groups"]) if total else part
    return pd.DataFrame({"host": pdf["host"].iloc[:1], "wrapper": [json.dumps(total)]})


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all ``pages``.

    Each task first joins its own pages of a host, so a host of any size sends
    one small row per task.
    """
    schema = "host string, wrapper string"
    own = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(_learn, schema)
    return own.groupBy("host").applyInPandas(_join_wrappers, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` as a struct ``row``, and the main ``text`` of each.

    - A null or empty page, or one without article text, has an empty text.
    - Pages without a valid URL share one wrapper.
    - Repeated rows each give a row; other columns pass through inside ``row``.
    """
    wrappers = staged(learn_wrappers(pages), "wrappers")

    @F.pandas_udf("string")
    def text(bodies: pd.Series, known: pd.Series) -> pd.Series:
        parsed = {w: json.loads(w) for w in known.unique() if w}
        return pd.Series([main_text(b, parsed.get(w)) for b, w in zip(bodies, known)], dtype=object)

    packed = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"))
    return packed.join(wrappers, "host", "left").select("row", text("row.html", "wrapper").alias("text"))
