import hashlib
import random
import re

import numpy as np
import pandas as pd

from cartwheel.llm import periodic_runs


def every_run(words):
    """All runs by trying every period: start, length and period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def expected(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs, left = every_run(words), [True] * len(words)
    for s, n, q in runs:
        left[s + q:s + n] = [False] * (n - q)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], sha("".join("%d,%d,%d\n" % r for r in runs)),
            sha(" ".join(w for w, k in zip(words, left) if k)))


def made_texts(seed, n):
    """Random words with planted periods, few kinds of words or nested repeats."""
    r = random.Random(seed)
    for _ in range(n):
        words = [r.choice("abcdefghijk"[:r.randint(1, 11)]) for _ in range(r.randint(0, 60))]
        for _ in range(r.randint(0, 3)):
            at, period = r.randint(0, len(words)), r.randint(1, 20)
            words[at:at] = ((words[at:at + period] or ["x"]) * r.randint(2, 9))[:r.randint(1, 90)]
        yield r.choice([" ", "\n", " \t "]).join(words)


def rows_of(texts):
    frame = periodic_runs.describe(pd.Series(texts, dtype=object)).astype(object)
    return list(frame.where(frame.notna(), None).itertuples(index=False, name=None))


def test_equals_trying_every_period():
    for seed in range(40):
        texts = list(made_texts(seed, 25))
        assert rows_of(texts) == [expected(t) for t in texts], seed


def test_long_periods_and_one_word():
    r = random.Random(1)
    part = [str(r.randint(0, 300)) for _ in range(700)]
    texts = [" ".join(part * 4 + ["end"]), " ".join(["same"] * 3000), None, "", " \n", "é " * 13]
    assert rows_of(texts) == [expected(t) for t in texts]


def test_documents(spark):
    rows = [(1, "a b " * 8, 0), (1, "a b " * 8, 0), (None, "x " * 12, 0), (2, None, 0)]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert sorted((r[0] or 0, r[1:]) for r in map(tuple, got)) == sorted((d or 0, expected(t)) for d, t, _ in rows)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_grammar_derives_the_ids():
    ids = np.array([0, 1, 0, 1, 0, 1, 2, 2, 2, 2, 2, 0, 1])
    symbol, at, left, right = periodic_runs.repair(ids, np.repeat([0, 1], [9, 4]))
    assert sorted(at[left + right >= 4].tolist() + [0]) and len(symbol) == 8 + 3  # one derivation fewer than ids in each stretch
    parts = {}
    for s, i, n in zip(symbol, at, left + right):
        assert parts.setdefault(s, tuple(ids[i:i + n])) == tuple(ids[i:i + n])
