"""Plain, slow versions of the text operators, for comparison on few rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest


def repeats(texts: list[str | None], size: int) -> list[tuple[int, int, int, str]]:
    """(n_bytes, n_removed, n_spans, sha256 of the rest) of each text, over all strings of ``size`` bytes."""
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + size] for t in raw for i in range(len(t) - size + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if times[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        rest = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest()))
    return out


def line_windows(rows: list[tuple[int, str | None]], size: int) -> dict[int, str | None]:
    """Texts by id without the lines of any window of ``size`` non-blank lines that came before."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[doc] = None
            continue
        lines, gone = text.split("\n"), set()
        full = [i for i, x in enumerate(lines) if x.strip(" ")]
        for k in range(len(full) - size + 1):
            window = tuple(lines[i].strip(" ") for i in full[k:k + size])
            if window in seen:
                gone.update(full[k:k + size])
            seen.add(window)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    """A to Z as lower case, nothing else."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def benchmark(texts: list[str | None], items: list[tuple[object, str | None]], size: int) -> list[tuple[int, int, list[str]]]:
    """(n_words, n_hit, items) of each text."""
    windows = defaultdict(set)
    for item, text in items:
        w = WORD.findall(lowered(text))
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(item)
    out = []
    for text in texts:
        w, hit, found = WORD.findall(lowered(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out.append((len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def simhash(text: str | None) -> int:
    """Unsigned SimHash of three-word shingles."""
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(rows: list[tuple[int, str | None]], bits: int) -> dict[int, tuple[int, int]]:
    """(fingerprint, smallest id reachable) by id, from all pairs."""
    prints = [(doc, simhash(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in prints}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, f) in enumerate(prints):
        for b, g in prints[:i]:
            if (f ^ g).bit_count() <= bits:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {doc: (f, top(doc)) for doc, f in prints}
