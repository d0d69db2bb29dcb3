"""Resampling, clustering and address filters against plain Python versions."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from gridmetry.llm import clustering, resampling, url_filter
from gridmetry.llm.url_filter import Rule
from tests.llm.plain import LOWER

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def draw(docs, target, percent, least_words):
    """Rows (doc_id, n_features, weight, score, rank) as ``resample`` returns them."""

    def runs(text):
        w = WORD.findall((text or "").translate(LOWER))
        every = w + [f"{a} {b}" for a, b in zip(w, w[1:])]
        return len(w), [zlib.crc32(r.encode()) % 10000 for r in every]

    found = [(i, *runs(t)) for i, t in docs]
    s, t = Counter(b for _, _, h in found for b in h), Counter(b for x in target for b in runs(x)[1])
    s_all, t_all = s.total() + 10000, t.total() + 10000
    rows = []
    for i, n, h in found:
        gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in h]
        weight = sum(gain) // len(gain) if gain else 0
        u = (int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((i, n, len(h), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(u)))))
    may = sorted((r for r in rows if r[1] >= least_words and r[4] is not None), key=lambda r: (-r[4], r[0]))
    rank = {id(r): n + 1 for n, r in enumerate(may[: percent * len(may) // 100])}
    return [(r[0], *r[2:], rank.get(id(r))) for r in rows]


def by_row(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


# Made-up texts.
def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "é1", "Ünï", "x", "42", "🙂", "delta"]
    texts = [rng.choice([" ", ", ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    docs = [(None, texts[0]), (None, None), (1, None), (2, ""), (3, "..."), (3, texts[1]), *enumerate(texts, 4)]
    target = [None, "alpha beta gamma", texts[5], "alpha"]
    frame = spark.createDataFrame([(i, t, "k", 0) for i, t in docs], "doc_id bigint, text string, key string, score int")
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, key int")
    got = resampling.resample(frame.repartition(7), wanted).drop("n_words").collect()
    assert by_row(map(tuple, got)) == by_row(draw(docs, target, 25, 20))
    assert resampling.resample(frame.where("false"), wanted.where("false")).count() == 0


def test_long_texts_are_split_in_pieces():
    text = "One two, THREE" + "x" * 40 + " é four-five   " + " " * 30 + "six"
    whole = [w for part in resampling.split_words(text) for w in part]
    for piece in range(1, 30):
        assert [w for part in resampling.split_words(text, piece) for w in part] == whole
        n, runs = resampling.hash_runs(resampling.split_words(text, piece), 3, 1000)
        assert n == 7 and sorted(runs) == sorted(resampling.hash_runs(iter([whole]), 3, 1000)[1])
    assert all(text[a:b].encode().lower().decode() == w for w, (a, b) in whole)


def lloyd(rows, k, rounds):
    """Rows (key, cluster, distance, cluster_inertia, inertia, centroid)."""
    first = sorted((sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)[:k]
    centroids = [np.array(v, object) for _, v in first]
    for step in range(rounds + 1):
        far = [[int(((np.array(v, object) - c) ** 2).sum()) for c in centroids] for _, v in rows]
        best = [f.index(min(f)) for f in far]
        if step < rounds:
            for c in set(best):
                members = [np.array(v, object) for (_, v), b in zip(rows, best) if b == c]
                centroids[c] = sum(members) // len(members)
    own = defaultdict(int)
    for f, b in zip(far, best):
        own[b] += f[b]
    return [(i, b, f[b], own[b], sum(own.values()), tuple(centroids[b])) for (i, _), f, b in zip(rows, far, best)]


@pytest.mark.parametrize("scale", [1, 3, 2**26])
def test_clusters_are_exact(spark, scale):
    rng = np.random.default_rng(scale)
    rows = [(i // 2, v.tolist()) for i, v in enumerate(rng.integers(-scale, scale, (90, 64)))]
    rows += [rows[3], rows[3], (None, rows[5][1]), (200, [0] * 64), (201, [-1] * 64)]
    odd = [(300, None), (301, [1, 2]), (302, [None] + [1] * 63), (303, [])]
    frame = spark.createDataFrame([(i, v, -1) for i, v in rows + odd], "vec_id bigint, vector array<bigint>, cluster int")
    got = clustering.cluster_vectors(frame.repartition(5), k=7, rounds=3).collect()
    assert by_row((*r[:5], tuple(r.centroid)) for r in got) == by_row(lloyd(rows, 7, 3))


def test_clusters_of_few_or_too_large_vectors(spark):
    frame = spark.createDataFrame([(1, [5] * 64), (2, [9] * 64)], "vec_id bigint, vector array<bigint>")
    assert [(r.distance, r.inertia) for r in clustering.cluster_vectors(frame).collect()] == [(0, 0), (0, 0)]
    assert clustering.cluster_vectors(frame.where("false")).count() == 0
    with pytest.raises(ValueError, match="too large"):
        clustering.pack(np.array([[2**27] * 64]))


RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        (None, "", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("http://A.Example.COM/en/1?x=/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("http://m.www.example.com/en/1#top", "m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://x.net/ES/1", "x.net", "/ES/1", None, "allow"),
        ("a://x.net/es/b://c", "x.net", "/es/b://c", "net/es/", "block"),
        ("http://x.Ünet?q", "x.Ünet", "", None, "allow"),
    ],
)
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "old")], "page_id bigint, url string, rule string")
    none = spark.createDataFrame([], "url string, good int")
    got = url_filter.judge_urls(pages, none, RULES)
    assert got.columns == ["page_id", "url", "rule", "host", "path", "verdict"]
    assert tuple(got.select("host", "path", "rule", "verdict").first()) == (host, path, rule, verdict)


# Made-up addresses and labels.
def test_bad_branches_are_rejected_and_like_ones_merge(spark):
    rows = [(f"http://a.org/news/{n}", 1) for n in range(40)]
    rows += [(f"http://a.org/casino/{n}.html", 0) for n in range(40)]
    rows += [(f"http://a.org/post-{chr(97 + n % 26)}{chr(97 + n // 26)}/1", int(n % 4 > 0)) for n in range(80)]
    rows += [("http://b.org/one/1", 0), ("http://c.org/x", None), (None, 0)]
    new = ["http://a.org/casino/9999", "http://a.org/news/7", "http://a.org/unseen/5", "http://b.org/one/2", "http://c.org/x"]
    labelled = spark.createDataFrame(rows, "url string, good int").repartition(6)
    pages = spark.createDataFrame([(u,) for u in new] * 2, "url string")
    got = {r.url: r.verdict for r in url_filter.judge_urls(pages, labelled, []).collect()}
    assert got == dict(zip(new, ["block", "allow", "allow", "allow", "allow"]))
    assert url_filter.judge_urls(pages, labelled, []).count() == 10
    assert url_filter.judge_urls(pages.where("false"), labelled, RULES).count() == 0
