"""Undo the disguises of words: look-alike characters, spacing, repetition.

A disguised word is read as the output of a noisy channel.  Each of its
characters may stand for several letters, for a separator or for a repeated
letter; of all readings, the Viterbi search returns the one that is likeliest
under a character trigram model of the corpus and the channel's costs.  A
separator may also part two words, so a disguised passage is read both as one
word and as several.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = ".-_*~'’,:;/ \t\n"
#: Costs in nats: reading a look-alike, dropping a separator, and keeping or dropping one more of a repeated letter.
SUBSTITUTED, SEPARATED, REPEATED = 1.0, 0.5, 0.5
#: Costs of reading a separator as a word's end: passages are read with few and with many words.
PARTED = (0.0, 2.0)
#: Characters that a disguised word takes at most, once its repetitions are cut to three.
#: Longer tokens are read in parts that overlap by as much.
LONGEST = 64

#: Single letters with one separator between each: "s t u p i d".
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-][^\W_]){3,}(?![^\W_])")
#: What stands between punctuation inside a token: the words of "you,idiot" or "you/1d10t".
PIECES = re.compile(r"[^\W_]{2,}")
TRIPLED = re.compile(r"([^\W\d_])\1\1")
#: More than three of a character, or of a character with a separator after it, say no more than three.
REPETITION = re.compile(r"((.)[ .*_-]?)\1{3,}")
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$") + "¿¡«»“”„…"

#: Character classes of the model: word edge, a to z, any byte of another letter.
CLASSES = 28
CLASS_OF = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)])


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow each other in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for b in batches:
            for t in b.column(0):
                c = CLASS_OF[np.frombuffer((t.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)]
                if len(c) > 2:
                    total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(CLASSES**3)
    for gram, n in docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts


def parts(token: str) -> list[str]:
    """A disguised token without long repetitions, in overlapping parts if it is long."""
    short = REPETITION.sub(r"\1\1\1", token)
    return [short[at : at + 2 * LONGEST] for at in range(0, max(1, len(short) - LONGEST), LONGEST)]


class Decoder:
    """Restores disguised words under the trigram counts of a corpus."""

    def __init__(self, counts: np.ndarray) -> None:
        c = counts.reshape(CLASSES, CLASSES, CLASSES) + 0.1
        self.cost = (-np.log(c / c.sum(axis=2, keepdims=True))).tolist()
        self.decode = lru_cache(maxsize=1 << 16)(self._decode)

    def _decode(self, word: str, parted: float | None = None) -> str:
        """The likeliest reading of a disguised word or, if separators may end
        words at the cost ``parted``, of several with blanks between them."""
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        previous = ""
        for ch in word:
            options = [("", SEPARATED)] if ch in SEPARATORS else [(ch, 0.0)] if ch.isalpha() else []
            options += [(" ", parted)] if parted is not None and ch in SEPARATORS else []
            options += [(x, SUBSTITUTED) for x in LOOKALIKES.get(ch, "")]
            if ch == previous:
                options = [(x, price + REPEATED) for x, price in options] + [("", REPEATED)]
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, read) in best.items():
                for letter, price in options or [("", 2 * SEPARATED)]:
                    if letter:
                        k = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                        state, total = (b, k), cost + price + self.cost[a][b][k]
                    else:
                        state, total = (a, b), cost + price
                    if total < step.get(state, (math.inf, ""))[0]:
                        step[state] = (total, read + letter)
            best, previous = step, previous if ch in SEPARATORS else ch
        return min((cost + self.cost[a][b][0], read) for (a, b), (cost, read) in best.items())[1]

    def words(self, text: str | None) -> set[str]:
        """The distinct lower-case words of a text, disguised ones restored."""
        low = (text or "").lower()
        plain = {w.strip(EDGES) for w in low.split()}
        parted = [w for w in plain if not w.isalnum()]
        plain.update(piece for w in parted for piece in PIECES.findall(w))
        odd = [w for w in plain if not w.isalpha()]
        if TRIPLED.search(low):
            odd += [w for w in plain if w.isalpha() and TRIPLED.search(w)]
        spaced = [part for m in SPACED.finditer(low) for part in parts(m[0]) if any(map(str.isalpha, part))]
        odd = [part for w in odd for part in parts(w) if any(map(str.isalpha, part))]
        plain.update(self.decode(part) for part in odd + spaced)
        plain.update(w for part in spaced for cost in PARTED for w in self.decode(part, cost).split())
        plain.discard("")
        return plain
