"""Benchmark passages inside documents, found by one Aho-Corasick scan."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

#: Bytes of normalised text: A-Z as a-z; all that is not a letter, a digit or beyond ASCII parts words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(rb"[^ ]+")
WINDOW = 10
#: Bytes of benchmark windows in one automaton, which bounds what a task holds and what is broadcast.
AUTOMATON_BYTES = 16 << 20

HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def windows_of(text: str | None, window: int = WINDOW) -> set[bytes]:
    """The distinct windows of an item, each with a blank at either end."""
    w = words_of(text)
    if not w:
        return set()
    return {b" " + b" ".join(w[i : i + window]) + b" " for i in range(max(1, len(w) - window + 1))}


def _blocks(benchmark: DataFrame, window: int) -> Iterator[dict[bytes, list[str]]]:
    """Windows with the items that hold them, in blocks of bounded size."""
    block: dict[bytes, list[str]] = {}
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for w in windows_of(text, window):
            size += len(w)
            names = block.setdefault(w, [])
            if item is not None:
                names.append(item)
        if size >= AUTOMATON_BYTES:
            yield block
            block, size = {}, 0
    yield block


def _scanner(windows: dict[bytes, list[str]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for w, items in windows.items():
        found.add_word(w.decode("latin-1"), (w.count(b" ") - 1, items))
    if windows:
        found.make_automaton()
    return found


def _original_spans(text: str, runs: list[list[int]]) -> list[dict[str, int]]:
    """Code point spans in ``text`` of runs of words, given by number."""
    raw = text.encode("utf-8", "surrogatepass")
    at = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    out, seen, chars = [], 0, 0
    for first, last in runs:
        ends = []
        for byte in (at[first][0], at[last][1]):
            chars += len(raw[seen:byte].decode("utf-8", "surrogatepass"))
            seen = byte
            ends.append(chars)
        out.append({"start": ends[0], "end": ends[1]})
    return out


class _Hits:
    """One text's words and what the automata have found in it so far."""

    def __init__(self, text: str | None) -> None:
        self.text = text
        words = words_of(text)
        self.n_words = len(words)
        self.normal = " " + b" ".join(words).decode("latin-1") + " " if words else ""
        self.found: set[tuple[int, int]] = set()
        self.items: set[str] = set()

    def scan(self, scanner: ahocorasick.Automaton) -> None:
        seen = blanks = 0
        for end, (length, names) in scanner.iter(self.normal):
            # A match ends with the blank that follows its last word.
            blanks += self.normal.count(" ", seen, end + 1)
            seen = end + 1
            self.found.add((blanks - 1 - length, blanks - 2))
            self.items.update(names)

    def result(self) -> dict:
        runs: list[list[int]] = []
        for first, last in sorted(self.found):
            if runs and first <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], last)
            else:
                runs.append([first, last])
        return {
            "n_words": self.n_words,
            "n_hit": sum(last - first + 1 for first, last in runs),
            "items": sorted(self.items),
            "spans": _original_spans(self.text, runs) if runs else [],
        }


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, into: str = "leak") -> DataFrame:
    """Add column ``into``: where benchmark items occur in each whole text.

    A struct of n_words, n_hit (words inside any occurring window), items (ids
    as strings, sorted) and spans (start, end in code points of the original
    text).  A window is ``window`` consecutive words of an item, or the whole
    item if it has fewer; items without words never match.  Texts of items
    without an id are searched for, but name no item.  A null text has no
    words.  Every row of ``docs`` stays, with its other columns.

    One automaton holds all windows of a benchmark of up to AUTOMATON_BYTES.
    A larger one is dealt into blocks of that size, and each batch of texts is
    scanned by one block's automaton after the other.
    """
    kept = [c for c in docs.columns if c != into]
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _blocks(benchmark, window)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = _scanner(blocks[0].value) if len(blocks) == 1 else None
        for b in batches:
            texts = [_Hits(t.as_py()) for t in b.column(b.num_columns - 1)]
            for block in blocks:
                scanner = only or _scanner(block.value)
                if len(scanner):
                    for t in texts:
                        t.scan(scanner)
            found = pa.array([t.result() for t in texts], HITS)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], [*b.schema.names[:-1], into])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(into, from_arrow_type(HITS))])
    return docs.select(*kept, F.col("text").alias("_scanned")).mapInArrow(scan, schema)
