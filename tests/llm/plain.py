"""Plain Python versions of the operators, for comparison on small tables."""

import hashlib
import re
from collections import defaultdict

from xxhash import xxh64_intdigest

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def spans_digest(found):
    """Spans (kind number, kind, start, end) joined by start, then kind."""
    ordered = sorted(found, key=lambda s: (s[2], s[0]))
    return sha256(",".join(f"{k}:{a}:{b}" for _, k, a, b in ordered))


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text):
    text = text or ""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((0, "email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append((1, "ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((2, "card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((3, "phone", *m.span()))
    return out


def secrets(text):
    text = text or ""
    out = []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text):
        if len(m[2]) >= 6:
            out.append((0, "assign", *m.span()))
    for kind, (name, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)], 1):
        for m in re.finditer(pattern, text):
            if len(m[0]) >= least:
                out.append((kind, name, *m.span()))
    return out


def repeated_bytes(texts, length=200):
    """Per text: which bytes a string covers that starts twice or more."""
    raw = [(t or "").encode() for t in texts]
    starts = defaultdict(int)
    for b in raw:
        for i in range(len(b) - length + 1):
            starts[b[i : i + length]] += 1
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        out.append((b, gone))
    return out


def repeated_words(docs, window=13):
    """Per (doc_id, text): its words, and which ones an earlier document has."""
    first = {}
    rows = [(d, WORD.findall(t or "")) for d, t in docs]
    for d, w in rows:
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if d is not None:
                first[key] = min(first.get(key, d), d)
    out = []
    for d, w in rows:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if d is not None and first[tuple(w[i : i + window])] < d:
                gone[i : i + window] = [True] * window
        out.append((w, gone))
    return out


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, linked):
    """The least index that each item reaches over links."""
    root = list(range(len(items)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(items))]


def benchmark_hits(text, items, window=10):
    """Number of words, of words hit, and the items that occur in a text."""
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = word.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for name, passage in items:
        w = word.findall((passage or "").translate(LOWER))
        n = min(window, len(w))
        grams = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(words), len(hit), sorted(found)
