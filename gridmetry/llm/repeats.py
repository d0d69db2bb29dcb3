"""Find the passages that texts repeat, without comparing texts in pairs.

A text is a row of symbols: bytes, or words.  All windows of a fixed length
that occur again are wanted.  Sorting every suffix of a corpus would ship each
window's content; instead, suffixes are told apart in rounds by ever longer
prefixes, and only those that still have company go on.

* Each window is represented by the least of its short grams.  Neighbouring
  windows mostly share it and form a run; equal windows have equal grams.
* Grams that very many runs share, those of a line that a third of all texts
  have, represent only windows without any other.  The text around such a line
  then spreads its windows over all slices.
* Runs meet by gram in *slices* of the corpus, and those without company end.
* What remains is compared by whole windows, in the same slices.

Texts are held in *chunks* of bounded size.  Chunks and slices exchange packed
arrays.  The grouped texts are shuffled once: every round reads that shuffle.
Windows are compared by 64-bit hashes, next to their equal grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text in a chunk, and those whose runs meet in a slice, on average.
CHUNK, SLICE = 16 << 20, 48 << 20

#: How often a gram occurs before it counts as frequent, in all and in a block of CHUNK characters at least.
FREQUENT, OFTEN = 1 << 14, 16
#: Grams looked at together when they are counted.
COUNTED = 1 << 20

#: Windows ``at`` to ``at + n - 1`` of text number ``doc`` in a chunk, which share the gram.
RUN = np.dtype([("gram", "<u8"), ("doc", "<u4"), ("at", "<u4"), ("n", "<u4")])
MESSAGE = "place bigint, chunk bigint, runs binary, extra binary"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Symbols of a text that are looked at together: a position shares 64 bits with a hash.
BLOCK = 1 << 28
_PLACE = np.uint64(BLOCK - 1)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two in this order."""
    h = a * _A
    h += b
    h ^= h >> np.uint64(32)
    h *= _B
    h ^= h >> np.uint64(29)
    return h


def grams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position on."""
    n, h = 1, symbols
    while 2 * n <= length:
        h, n = mix(h[:-n], h[n:]), 2 * n
    return h if n == length else mix(h[: len(h) - (length - n)], h[length - n :])


class Grams:
    """A set of grams that arrays can be looked up in."""

    def __init__(self, known: list[int]) -> None:
        self.known = np.sort(np.array(known, np.int64).view(np.uint64))
        self.ends = np.zeros(1 << 16, bool)
        self.ends[self.known & np.uint64(0xFFFF)] = True

    def places(self, g: np.ndarray) -> np.ndarray:
        """Where ``g`` holds one of them."""
        at = np.flatnonzero(self.ends[g & np.uint64(0xFFFF)]) if len(self.known) else np.empty(0, np.int64)
        near = np.minimum(np.searchsorted(self.known, g[at]), len(self.known) - 1)
        return at[self.known[near] == g[at]] if len(at) else at


NONE = Grams([])


def runs_of(symbols: np.ndarray, window: int, gram: int, frequent: Grams = NONE, block: int = BLOCK) -> np.ndarray:
    """The runs of neighbouring windows that share their least gram; a frequent
    one counts as greater than all others."""
    found = [np.empty(0, RUN)]
    for at in range(0, len(symbols) - window + 1, block - window + 1):
        found.append(_runs_in_block(symbols[at : at + block], window, gram, frequent))
        found[-1]["at"] += np.uint32(at)
    return np.concatenate(found)


def _runs_in_block(symbols: np.ndarray, window: int, gram: int, frequent: Grams) -> np.ndarray:
    g = grams(symbols, gram)
    order = g >> np.uint64(1)
    order[frequent.places(g)] |= np.uint64(1 << 63)
    # The position in the low bits makes the first of equal grams the least.
    least = (order & ~_PLACE) | np.arange(len(g), dtype=np.uint64)
    n, width = 1, window - gram + 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if n < width:
        least = np.minimum(least[: len(least) - (width - n)], least[width - n :])
    least &= _PLACE
    at = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    out = np.empty(len(at), RUN)
    out["gram"], out["doc"], out["at"] = g[least[at].astype(np.int64)], 0, at
    out["n"] = np.diff(at, append=len(least))
    return out


def spread(runs: np.ndarray) -> np.ndarray:
    """The window starts of all runs, one after the other."""
    n = runs["n"].astype(np.int64)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(runs["at"].astype(np.int64), n)


def in_company(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def intervals(runs: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Runs cut down to their repeated windows; ``repeated`` has all windows in turn."""
    if not len(repeated):
        return runs[:0]
    n = runs["n"].astype(np.int64)
    first = np.cumsum(n) - n
    edge = np.zeros(len(repeated) + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(repeated & (edge[:-1] | np.concatenate([[True], ~repeated[:-1]])))
    ends = np.flatnonzero(repeated & (np.concatenate([edge[1:-1], [True]]) | np.concatenate([~repeated[1:], [True]])))
    of = np.searchsorted(first, begins, "right") - 1
    out = runs[of].copy()
    out["at"] += (begins - first[of]).astype(np.uint32)
    out["n"] = ends - begins + 1
    return out


def covered(size: int, found: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a repeated window."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, found["at"], 1)
    np.add.at(change, found["at"].astype(np.int64) + found["n"] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _packed(place: list, chunk: list, runs: list, extra: list) -> pa.Table:
    return pa.table(
        {
            "place": pa.array(place, pa.int64()),
            "chunk": pa.array(chunk, pa.int64()),
            "runs": pa.array([r.tobytes() for r in runs], pa.binary()),
            "extra": pa.array([e.tobytes() for e in extra], pa.binary()),
        }
    )


def _ordered(table: pa.Table) -> tuple[list, list[str]]:
    order = table.select(["doc_id", "mark"]).to_pandas().sort_values(["doc_id", "mark"], kind="stable").index.to_numpy()
    table = table.select(["doc_id", "text"]).take(pa.array(order))
    return table["doc_id"].to_pylist(), table["text"]


def _deal(slices: int, chunk: int, runs: np.ndarray, extra: np.ndarray, per_run: np.ndarray | None = None) -> pa.Table:
    """One message for each slice that runs belong to.  ``extra`` has one
    value per run, or as many as ``per_run`` says."""
    slice_of = (runs["gram"] % np.uint64(slices)).astype(np.int64)
    order = np.argsort(slice_of, kind="stable")
    if per_run is not None:
        first = np.cumsum(per_run) - per_run
        n = per_run[order]
        extra = extra[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[order], n)]
    elif len(extra):
        extra = extra[order]
    runs = runs[order]
    cuts = np.flatnonzero(np.diff(slice_of[order])) + 1
    sizes = cuts if per_run is None else np.cumsum(per_run[order])[cuts - 1]
    parts = np.split(runs, cuts) if len(runs) else []
    extras = np.split(extra, sizes) if len(extra) else [extra] * len(parts)
    return _packed([int(p["gram"][0] % np.uint64(slices)) for p in parts], [chunk] * len(parts), parts, extras)


class Exchange:
    """Rounds between the chunks that hold ``docs`` and the slices of their runs.

    ``docs`` has doc_id and text, which is not null.  Rows that are alike in
    both are interchangeable, so a chunk's texts are numbered alike each time.
    """

    def __init__(self, docs: DataFrame) -> None:
        size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        self.docs, self.size, self.slices = docs, size, 1 + size // SLICE
        mark = F.xxhash64("text")
        chunk: Column = F.pmod(F.xxhash64("doc_id", mark), F.lit(1 + size // CHUNK))
        self.texts = docs.select(chunk.alias("chunk"), mark.alias("mark"), "doc_id", "text").groupBy("chunk")

    def frequent(self, symbols: Callable[[object, str], np.ndarray], gram: int) -> Grams:
        """Grams that occur about FREQUENT times or more.  Texts are counted in
        blocks where they lie; a block reports the grams that have half its share
        of that, so few numbers are shuffled."""
        size, limit, often, block = self.size, FREQUENT // 2, OFTEN, CHUNK

        def counted(texts: list[tuple[object, str]]) -> pa.RecordBatch:
            def batches() -> Iterator[np.ndarray]:
                held, n = [], 0
                for doc_id, text in texts:
                    s = symbols(doc_id, text)
                    if len(s) >= gram:
                        held.append(grams(s, gram))
                        n += len(held[-1])
                    if n >= COUNTED:
                        yield np.concatenate(held)
                        held, n = [], 0
                yield np.concatenate([np.empty(0, np.uint64), *held])

            # Grams are first counted by their low bits alone, which rules out nearly all.
            low, least = np.uint64(4 * COUNTED - 1), max(often, limit * sum(len(t) for _, t in texts) // max(1, size))
            about = sum(np.bincount((g & low).view(np.int64), minlength=4 * COUNTED) for g in batches())
            found, n = np.unique(np.concatenate([g[about[g & low] >= least] for g in batches()]), return_counts=True)
            columns = [pa.array(found[n >= least].view(np.int64)), pa.array(n[n >= least].astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["gram", "n"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, held = [], 0
            for b in batches:
                for doc_id, t in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                    texts.append((doc_id, t.as_py()))
                    held += len(texts[-1][1])
                    if held >= block:
                        yield counted(texts)
                        texts, held = [], 0
            yield counted(texts)

        counts = self.docs.select("doc_id", "text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
        return Grams([r.gram for r in counts.where(F.col("n") >= limit).collect()])

    def send(self, symbols: Callable[[object, str], np.ndarray], window: int, gram: int) -> DataFrame:
        """First round: the runs of each chunk's texts, whose ``symbols`` depend on doc_id and text."""

        slices, frequent = self.slices, self.frequent(symbols, gram)

        def step(key: tuple, table: pa.Table) -> pa.Table:
            found = [np.empty(0, RUN)]
            for n, (doc_id, t) in enumerate(zip(*_ordered(table), strict=True)):
                found.append(runs_of(symbols(doc_id, t.as_py()), window, gram, frequent))
                found[-1]["doc"] = n
            return _deal(slices, key[0].as_py(), np.concatenate(found), np.empty(0))

        return self.texts.applyInArrow(step, MESSAGE)

    def answer(self, notes: DataFrame, reply: Callable[..., tuple]) -> DataFrame:
        """A further round: ``reply`` turns the runs that came back to a chunk,
        and what came with them, into runs and values to send."""

        slices = self.slices

        def step(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
            if not notes.num_rows or not table.num_rows:
                return _packed([], [], [], [])
            runs = np.concatenate([np.frombuffer(x.as_py(), RUN) for x in notes["runs"]])
            extra = b"".join(x.as_py() for x in notes["extra"])
            return _deal(slices, key[0].as_py(), *reply(*_ordered(table), runs, extra))

        return self.texts.cogroup(notes.groupBy("chunk")).applyInArrow(step, MESSAGE)

    def finish(self, notes: DataFrame, result: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Last round: one row per text from the runs that came back."""

        def step(key: tuple, table: pa.Table, notes: pa.Table) -> pa.Table:
            runs = np.concatenate([np.empty(0, RUN), *(np.frombuffer(x.as_py(), RUN) for x in notes["runs"])])
            runs = runs[np.argsort(runs["doc"], kind="stable")]
            ids, texts = _ordered(table)
            cuts = np.searchsorted(runs["doc"], np.arange(len(ids) + 1))
            return result(ids, texts, [runs[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])

        return self.texts.cogroup(notes.groupBy("chunk")).applyInArrow(step, schema)

    @staticmethod
    def meet(messages: DataFrame, merge: Callable[[np.ndarray, bytes], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """Bring the runs of a slice together.  ``merge`` gets all of them with
        what came along, and returns, for each run in turn, those to send back
        (runs with ``doc`` as given, and their row's number), and a value each."""

        def step(key: tuple, table: pa.Table) -> pa.Table:
            parts = [np.frombuffer(x.as_py(), RUN) for x in table["runs"]]
            extra = b"".join(x.as_py() for x in table["extra"])
            source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            back, of, value = merge(np.concatenate(parts), extra)
            chunks = table["chunk"].to_numpy()[source[of]]
            order = np.argsort(chunks, kind="stable")
            back, value, chunks = back[order], value[order] if len(value) else value, chunks[order]
            cuts = np.flatnonzero(np.diff(chunks)) + 1
            runs = np.split(back, cuts) if len(back) else []
            values = np.split(value, cuts) if len(value) else [value] * len(runs)
            return _packed([key[0].as_py()] * len(runs), chunks[np.concatenate([[0], cuts])].tolist() if len(back) else [], runs, values)

        return messages.groupBy("place").applyInArrow(step, MESSAGE)


def by_doc(runs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of texts, in order, with the places of their runs."""
    order = np.argsort(runs["doc"], kind="stable")
    docs, first = np.unique(runs["doc"][order], return_index=True)
    yield from zip(docs.tolist(), np.split(order, first[1:]), strict=True)


def repeated_grams(runs: np.ndarray, _: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge step: send back the runs whose gram another run has too."""
    of = np.flatnonzero(in_company(runs["gram"]))
    return runs[of], of, np.empty(0)
