"""Remove passages of words that an earlier document has already."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridmetry.llm.repeats import Exchange, by_doc, covered, grams, intervals, repeated_grams, spread

WINDOW, PREFIX = 13, 5


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def _symbols(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words, repeat(1)), np.uint64, len(words))


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word inside a window that an earlier document holds too.

    Words are what ASCII white space separates, unchanged; a null text has
    none.  A window of ``window`` words goes from a document if the same words
    start anywhere in a document with a smaller doc_id, judged on the texts as
    given; so the first document keeps it.  Documents without an id, and those
    that share one, don't count as earlier or later than each other.  Returns
    one row per row of ``docs``: doc_id, n_words, n_removed and kept (the
    remaining words, joined by blanks, as bytes).
    """
    prefix = min(PREFIX, window)
    texts = Exchange(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def symbols(doc_id: int | None, text: str) -> np.ndarray:
        return _symbols(_words(text)) if doc_id is not None else np.empty(0, np.uint64)

    def windows(ids: list, texts: pa.ChunkedArray, runs: np.ndarray, _: bytes) -> tuple:
        """The run's document, then the hashes of its windows."""
        size = runs["n"].astype(np.int64) + 1
        first = np.cumsum(size) - size
        out = np.empty(size.sum(), np.uint64)
        for doc, of in by_doc(runs):
            w, r = grams(_symbols(_words(texts[doc].as_py())), window), runs[of]
            n = r["n"].astype(np.int64)
            out[first[of]] = np.int64(ids[doc]).astype(np.uint64)
            out[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[of] + 1, n)] = w[spread(r)]
        return runs, out, size

    def compare(runs: np.ndarray, extra: bytes) -> tuple:
        values = np.frombuffer(extra, np.uint64)
        n = runs["n"].astype(np.int64)
        first = np.cumsum(n + 1) - n - 1
        heads = np.zeros(len(values), bool)
        heads[first] = True
        hashes, doc = values[~heads], np.repeat(values[first].astype(np.int64), n)
        order = np.lexsort((doc, hashes))
        begins = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
        earliest = doc[order[begins]][np.cumsum(begins) - 1]
        repeated = np.zeros(len(doc), bool)
        repeated[order] = doc[order] > earliest
        numbered = runs.copy()
        numbered["gram"] = np.arange(len(runs))
        cut = intervals(numbered, repeated)
        return cut, cut["gram"].astype(np.int64), np.empty(0)

    def cut(ids: list, texts: pa.ChunkedArray, found: list[np.ndarray]) -> pa.Table:
        rows = []
        for doc_id, t, runs in zip(ids, texts, found, strict=True):
            words = _words(t.as_py())
            gone = covered(len(words), runs, window) if len(runs) else np.zeros(len(words), bool)
            kept = [w for w, x in zip(words, gone.tolist(), strict=True) if not x] if gone.any() else words
            rows.append((doc_id, len(words), int(gone.sum()), b" ".join(kept)))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_words", "n_removed", "kept"])

    runs = texts.meet(texts.send(symbols, window, prefix), repeated_grams)
    runs = texts.meet(texts.answer(runs, windows), compare)
    return texts.finish(runs, cut, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
