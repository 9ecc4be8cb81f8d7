"""Passages that repeat themselves back to back: runs of words with a period.

A run of period q is a stretch of words in which words q apart are identical, at least two periods and
``LEAST`` words long, that no neighbouring word extends; q is its smallest period.

1. Two words of a run that are a period apart begin the same six words.  So only stretches covered by
   six words that occur again in the text are searched; most texts have none.
2. Re-Pair turns the word ids of these stretches into a grammar: the most frequent pair of symbols
   becomes a new symbol, again and again.  Pairs that don't touch a more frequent one are replaced
   in the same round, so the grammar is balanced even where a long period repeats often.
3. A run lies in some symbol's expansion across the boundary between that symbol's two halves.  These
   runs are computed once per symbol and carried over to every place where the symbol was derived.
   What a neighbouring word extends is a piece of a run that a larger symbol holds whole; equal
   intervals are merged, and the smallest period counts.

Words are runs without ASCII white space, case kept.  Null, empty and blank texts have no words and no
runs.  Rows are treated one by one, so repeated rows agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cartwheel.llm.words import joined_hashes, mixed, portions, split_words

LEAST, SEED = 12, 6
#: Boundary and period combinations that are looked at together.
CHUNK = 1 << 21
RESULT = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")


def searched(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words lie in ``SEED`` words that occur twice in their text."""
    six = joined_hashes(words, SEED)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(six)]
    whole = np.flatnonzero(bounds[1:][text] - np.arange(len(six)) >= SEED)
    _, kind, n = np.unique(mixed(six[whole] + text[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = whole[n[kind] > 1]
    change = np.bincount(twice, minlength=len(words) + SEED + 1) - np.bincount(twice + SEED, minlength=len(words) + SEED + 1)
    return np.cumsum(change)[:len(words)] > 0


def names(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ... a number for the 2^k ids from each position on; equal ids, equal numbers."""
    out = [np.unique(ids, return_inverse=True)[1]]
    while 2 << len(out) - 1 <= longest:
        last, half = out[-1], 1 << len(out) - 1
        out.append(np.unique(last[:-half] * (last.max() + 1) + last[half:], return_inverse=True)[1])
    return out


def agreement(named: list[np.ndarray], a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many ids, up to ``most``, agree from positions ``a`` and ``b`` on, or before them with ``back``."""
    done = np.zeros(len(a), np.int64)
    for k in range(len(named) - 1, -1, -1):
        i = np.flatnonzero(done + (1 << k) <= most)
        shift = -done[i] - (1 << k) if back else done[i]
        done[i[named[k][a[i] + shift] == named[k][b[i] + shift]]] += 1 << k
    return done


def repair(ids: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, ...]:
    """Derive every stretch of ``ids`` from one symbol.  Returns each derivation of a pair: its symbol, its
    position, and the lengths of its left and right half."""
    symbol, at, size = ids, np.arange(len(ids)), np.ones(len(ids), np.int64)
    out, fresh = [(np.zeros(0, np.int64),) * 4], int(ids.max(initial=0)) + 1
    while (inside := stretch[:-1] == stretch[1:]).any():
        _, pair = np.unique(symbol[:-1] * fresh + symbol[1:], return_inverse=True)
        often = np.bincount(pair, inside)  # pairs across two stretches don't count
        rank = np.empty(len(often), np.int64)
        rank[np.lexsort((mixed(np.arange(len(often))), often))] = np.arange(1, len(often) + 1)
        rank = np.where(inside, rank[pair], 0)
        # one pair several times in a row is one symbol repeated: every second pair of it is taken
        first = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
        edge = np.concatenate(([0], rank[first], [0]))
        top = (edge[1:-1] > edge[:-2]) & (edge[1:-1] > edge[2:])
        length = np.diff(np.concatenate((first, [len(rank)])))
        place = np.arange(len(rank)) - np.repeat(first, length)
        i = np.flatnonzero(np.repeat(top, length) & (place % 2 == 0))
        kinds, new = np.unique(pair[i], return_inverse=True)
        out.append((fresh + new, at[i], size[i], size[i + 1]))
        symbol, size, left = symbol.copy(), size.copy(), np.ones(len(symbol), bool)
        symbol[i] = fresh + new
        size[i] += size[i + 1]
        left[i + 1] = False
        symbol, at, size, stretch, fresh = symbol[left], at[left], size[left], stretch[left], fresh + len(kinds)
    return tuple(map(np.concatenate, zip(*out)))


def smallest_periods(start: np.ndarray, end: np.ndarray, period: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which rows to keep so that every interval of an owner is there once, with its smallest period."""
    order = np.lexsort((period, end, start, owner))
    same = np.ones(len(order), bool)
    for x in (start, end, owner):
        same[1:] &= x[order][1:] == x[order][:-1]
    same[:1] = False
    return order[~same]


def crossing_runs(named: list[np.ndarray], at: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of each expansion that cross the boundary of its halves: expansion, start, end and period."""
    ids, end, found = named[0], at + left + right, []
    chunk = np.cumsum(left + right) // CHUNK
    for c in np.unique(chunk):
        mine = np.flatnonzero(chunk == c)
        n = (left + right)[mine]
        node = np.repeat(mine, n)
        # a run holds a whole period on one side of the boundary: x and y are its first pair of places there
        y = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
        after = y > left[node]
        period = np.where(after, y - left[node], y)
        x = (at + left)[node] - np.where(after, 0, period)
        near = np.where(after, ids[x - 1] == ids[x - 1 + period], ids[x] == ids[np.minimum(x + period, len(ids) - 1)])
        node, x, period = node[near], x[near], period[near]
        start = x - agreement(named, x, x + period, x - at[node], back=True)
        stop = x + period + agreement(named, x, x + period, end[node] - x - period)
        long = stop - start >= np.maximum(2 * period, LEAST)
        found.append((node[long], start[long], stop[long], period[long]))
    node, start, stop, period = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    kept = smallest_periods(start, stop, period, node)
    return node[kept], start[kept], stop[kept], period[kept]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, in order of start and period."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.flatnonzero(searched(words, bounds))
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    breaks = (np.diff(place) > 1) | (text[place][1:] != text[place][:-1])
    stretch = np.concatenate(([0], np.cumsum(breaks)))
    named = names(words[place], int(np.bincount(stretch).max()))
    ids = named[0]
    symbol, at, left, right = repair(ids, stretch)
    large = left + right >= LEAST
    symbol, at, left, right = symbol[large], at[large], left[large], right[large]
    _, once, kind = np.unique(symbol, return_index=True, return_inverse=True)
    node, start, end, period = crossing_runs(named, at[once], left[once], right[once])
    # carry the runs of each symbol over to all its derivations
    n = np.bincount(node, minlength=len(once))
    begin, n = (np.cumsum(n) - n)[kind], n[kind]
    run = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
    shift = np.repeat(at, n) - at[once][node[run]]
    start, end, period = start[run] + shift, end[run] + shift, period[run]
    # drop what a neighbouring word extends
    whole = np.append(ids, -1)
    before = (start > 0) & (stretch[start - 1] == stretch[start]) & (ids[start - 1] == ids[start - 1 + period])
    after = (np.append(stretch, -1)[end] == stretch[start]) & (whole[end] == whole[end - period])
    start, end, period = (x[~before & ~after] for x in (start, end, period))
    kept = smallest_periods(start, end, period, 0 * start)
    start, end, period = place[start[kept]], place[end[kept] - 1] + 1, period[kept]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def describe(texts: pd.Series) -> pd.DataFrame:
    """The columns of ``RESULT`` for each text."""
    words = split_words(texts, lower=False)
    start, end, period = find_runs(words.hashes, words.bounds)
    # words that only repeat what a run began with are left out
    change = np.bincount(start + period, minlength=len(words.hashes) + 1) - np.bincount(end, minlength=len(words.hashes) + 1)
    kept = np.cumsum(change)[:len(words.hashes)] == 0
    data = np.append(np.frombuffer(words.joined, np.uint8), np.uint8(32))
    a, b = words.starts[kept], words.ends[kept]
    data[b] = 32
    size = len(data) + 1
    line = data[np.cumsum(np.bincount(a, minlength=size) - np.bincount(b + 1, minlength=size))[:-1] > 0].tobytes()
    ends = np.concatenate(([0], np.cumsum(b + 1 - a)))[np.concatenate(([0], np.cumsum(kept)))[words.bounds]]
    of = np.searchsorted(start, words.bounds)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    out = []
    for i, zero in enumerate(words.bounds[:-1]):
        runs = list(zip((start[of[i]:of[i + 1]] - zero).tolist(), (end - start)[of[i]:of[i + 1]].tolist(), period[of[i]:of[i + 1]].tolist()))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        out.append((len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                    sha("".join("%d,%d,%d\n" % r for r in runs).encode()), sha(line[ends[i]:max(ends[i + 1] - 1, ends[i])])))
    names, kinds = zip(*(c.split() for c in RESULT.split(", ")))
    return pd.DataFrame(out, columns=names).astype({c: "Int64" for c, kind in zip(names, kinds) if kind == "long"})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each document ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` of its longest run, or nulls;
    and digests of all runs and of the text without repeated periods."""

    def describe_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in portions(batch["text"]):
                found = describe(batch["text"].iloc[rows])
                found.insert(0, "doc_id", batch["doc_id"].iloc[rows].array)
                yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(describe_all, f"doc_id {kind}, {RESULT}")
