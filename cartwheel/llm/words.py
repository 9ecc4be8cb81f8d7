"""Words and word shingles of many texts at once, as 64-bit hashes in flat arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z put in lower case.  Hashing whole batches with array operations costs
tens of nanoseconds a word, so later steps can recompute the words of a text instead of storing them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

WINDOW = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = np.asarray(values).astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CASED = mixed(np.uint64(0x632BE59BD9B4E019) * np.arange(1, 257, dtype=np.uint64))
_CODE = _CASED[_LOWER]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``.  ``starts``
    and ``ends`` are byte positions in ``joined``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: bytes

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


_UP, _DOWN = _powers(_BASE, WINDOW + 1), _powers(_INVERSE, WINDOW + 1)


def split_words(texts: Iterable[str | None], lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """All words of the texts; a null text has none.  ``lower=False`` tells A-Z from a-z; ``between``
    marks the byte values that part words, which must include the newline."""
    code = _CODE if lower else _CASED
    parts = [(t or "").encode() for t in texts]
    joined = b"\n".join(parts)
    data = np.frombuffer(joined, np.uint8)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        to = min(len(data), at + WINDOW)
        space = between[data[at:to]]
        if to < len(data):  # end the window at white space, so that no word is cut
            if space.any():
                to = at + len(space) - int(space[::-1].argmax())
            else:  # a word longer than the window
                while to < len(data) and not between[data[to]]:
                    to += 1
            space = between[data[at:to]]
        up, down = (_UP, _DOWN) if to - at <= WINDOW else (_powers(_BASE, to - at + 1), _powers(_INVERSE, to - at + 1))
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        first, last = edge[0::2], edge[1::2]
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(code[data[at:to]] * up[:to - at], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = to
    cat = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    start = cat(starts, np.int64)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    return Words(cat(hashes, np.uint64), np.searchsorted(start, begins), start, cat(ends, np.int64), joined)


def portions(texts: pd.Series, chars: int = 6 << 20) -> Iterator[slice]:
    """Row ranges of about ``chars`` characters each, to work through a batch in bounded memory."""
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + chars, side="right")))
        yield slice(start, stop)
        start = stop


def joined_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive hashes."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k:len(hashes) - n + 1 + k]
    return mixed(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``n`` words; a shorter text that has
    words is one shingle as a whole."""
    runs = joined_hashes(words.hashes, n)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        else:
            out.append(joined_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
