"""Remove passages of bytes that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetry.llm.repeats import Exchange, by_doc, covered, grams, in_company, intervals, mix, repeated_grams, spread
from gridmetry.llm.suffixes import suffix_order

LENGTH, GRAM = 200, 64
#: Bytes whose suffixes are sorted together.
SHARD = 2 << 20
#: A random value for each byte.
SYMBOLS = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
#: How a run fares once whole runs are compared: its windows are unknown yet, or
#: all repeated; of equal runs, one speaks for all when windows are compared.
UNKNOWN, SPEAKS, SILENT = range(3)


def _symbols(text: str) -> np.ndarray:
    return SYMBOLS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


def repeated_windows(values: np.ndarray, first: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the runs, in turn, are alike another one.

    ``runs`` are in order of their gram, and the bytes under each begin at
    ``first`` in ``values``.  They are dealt into shards of SHARD bytes, and each
    shard's suffixes sorted.  Runs of one gram mostly share a shard.  Where they
    don't, the shards' sorted windows are merged: each shard looks its own up,
    by binary search, among those that other shards have too.
    """
    size = runs["n"].astype(np.int64) + length - 1
    shard = (np.cumsum(size) - size) // SHARD
    if len(runs):
        # A gram's runs go where its first one goes, unless they fill a shard.
        begins = np.flatnonzero(np.concatenate([[True], runs["gram"][1:] != runs["gram"][:-1]]))
        group = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(runs)))
        small = np.add.reduceat(size, begins) <= SHARD
        shard = np.where(small[group], shard[begins][group], shard)
    found, kept = [], []
    for part in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(shard)) + 1):
        if not len(part):
            continue
        text = np.concatenate([values[a : a + n] for a, n in zip(first[part].tolist(), size[part].tolist(), strict=True)])
        at = runs[part].copy()
        at["at"] = np.cumsum(size[part]) - size[part]
        starts = spread(at)
        _, rank = suffix_order(text, length)
        found.append(in_company(rank[starts]))
        shared = not small[group[part]].all()
        kept.append(grams(SYMBOLS[text], length)[starts] if shared else np.empty(0, np.uint64))
    distinct = np.sort(np.concatenate([np.empty(0, np.uint64), *map(np.unique, kept)]))
    common = np.unique(distinct[1:][distinct[1:] == distinct[:-1]])
    for repeated, windows in zip(found, kept, strict=True):
        if len(windows) and len(common):
            near = np.minimum(np.searchsorted(common, windows), len(common) - 1)
            repeated |= common[near] == windows
    return np.concatenate([np.empty(0, bool), *found])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers.

    Texts are UTF-8 bytes, null ones empty.  A string is repeated if it also
    starts elsewhere, in the same text or in another; all copies go, and they
    are judged on the texts as given.  Returns one row per row of ``docs``:
    doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept
    (the remaining bytes).  A cut may fall inside a character.
    """
    gram = min(GRAM, length)
    texts = Exchange(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def whole_runs(ids: list, texts: pa.ChunkedArray, runs: np.ndarray, _: bytes) -> tuple:
        """A run's first and last window, which overlap, stand for all it covers."""
        content = np.empty(len(runs), np.uint64)
        for doc, of in by_doc(runs):
            w, r = grams(_symbols(texts[doc].as_py()), length), runs[of]
            content[of] = mix(mix(w[r["at"]], w[r["at"] + r["n"] - 1]), r["n"].astype(np.uint64))
        return runs, content

    def compare_runs(runs: np.ndarray, extra: bytes) -> tuple:
        content = np.frombuffer(extra, np.uint64)
        order = np.argsort(content, kind="stable")
        first = np.concatenate([[True], content[order[1:]] != content[order[:-1]]])
        fate = np.full(len(runs), SILENT, np.uint8)
        fate[order[first]] = SPEAKS
        fate[~in_company(content)] = UNKNOWN
        return runs, np.arange(len(runs)), fate

    def contents(ids: list, texts: pa.ChunkedArray, runs: np.ndarray, extra: bytes) -> tuple:
        """Each run's fate, then the bytes under its windows if they are needed."""
        fate = np.frombuffer(extra, np.uint8)
        size = np.where(fate == SILENT, 1, runs["n"].astype(np.int64) + length)
        first = np.cumsum(size) - size
        out = np.empty(size.sum(), np.uint8)
        out[first] = fate
        for doc, of in by_doc(runs):
            raw = np.frombuffer(texts[doc].as_py().encode("utf-8", "surrogatepass"), np.uint8)
            for i in of[fate[of] != SILENT].tolist():
                at = runs["at"][i]
                out[first[i] + 1 : first[i] + size[i]] = raw[at : at + size[i] - 1]
        return runs, out, size

    def compare_contents(runs: np.ndarray, extra: bytes) -> tuple:
        values = np.frombuffer(extra, np.uint8)
        fate, first, at = np.empty(len(runs), np.uint8), np.empty(len(runs), np.int64), 0
        for i, n in enumerate(runs["n"].tolist()):
            first[i], fate[i] = at + 1, values[at]
            at += 1 if fate[i] == SILENT else n + length
        give = np.flatnonzero(fate != SILENT)
        give = give[np.argsort(runs["gram"][give], kind="stable")]
        repeated = repeated_windows(values, first[give], runs[give], length)
        repeated |= np.repeat(fate[give] == SPEAKS, runs["n"][give])
        numbered = runs[give].copy()
        numbered["gram"] = give
        cut = intervals(numbered, repeated)
        silent = np.flatnonzero(fate == SILENT)
        return np.concatenate([cut, runs[silent]]), np.concatenate([cut["gram"].astype(np.int64), silent]), np.empty(0)

    def cut(ids: list, texts: pa.ChunkedArray, found: list[np.ndarray]) -> pa.Table:
        rows = []
        for doc_id, t, runs in zip(ids, texts, found, strict=True):
            raw = np.frombuffer(t.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            gone = covered(len(raw), runs, length)
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            rows.append((doc_id, len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    runs = texts.meet(texts.send(lambda _, text: _symbols(text), length, gram), repeated_grams)
    runs = texts.meet(texts.answer(runs, whole_runs), compare_runs)
    runs = texts.meet(texts.answer(runs, contents), compare_contents)
    return texts.finish(runs, cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
