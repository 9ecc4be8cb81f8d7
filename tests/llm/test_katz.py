"""Text scores against a dictionary model that follows the recursion token by token."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import katz


def by_recursion(train, texts):
    split = lambda t: ["<s>", *(t or "").lower().split(), "</s>"]
    words, pairs = Counter(), Counter()
    for t in train:
        s = split(t)
        words.update(s[1:])
        pairs.update(zip(s, s[1:]))
    total = sum(words.values())
    one, two = (katz.good_turing(Counter(c.values())) for c in (words, pairs))
    cut = lambda n, f: n * f[n - 1] if n <= len(f) else n
    whole = max(total, sum(cut(n, one) for n in words.values()) + 1)
    p = {w: cut(n, one) / whole for w, n in words.items()}
    p[None] = 1 - sum(p.values())
    before = words | {"<s>": words["</s>"]}
    after = {}
    for (v, w), n in pairs.items():
        after.setdefault(v, {})[w] = cut(n, two) / (before[v] + 1)
    weight = {v: (1 - sum(a.values())) / (1 - sum(p[w] for w in a)) for v, a in after.items()}
    for v, a in after.items():  # each distribution sums to one
        assert math.isclose(sum(a.get(w, weight[v] * q) for w, q in p.items()), 1)
    out = []
    for t in texts:
        s = split(t)
        score = sum(math.log10(after[v][w] if w in after.get(v, {}) else weight.get(v, 1) * p[w if w in p else None]) for v, w in zip(s, s[1:]))
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in s[1:])
        out.append((len(s) - 1, sum(words[w] > 0 for w in s[1:]), base, score))
    return out


@pytest.mark.parametrize("buckets,common,crowded", [(1, 10**9, 512), (7, 1, 10), (5, 30, 2), (9, 10**9, 10), (50_000, 10, 100)])
def test_equals_the_recursion(spark, monkeypatch, buckets, common, crowded):
    monkeypatch.setattr(katz, "CROWDED", crowded)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t", "Once", "once", "never seen before"] + [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randrange(1, 300))) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, i % 5 != 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, train boolean, word string")
    model = katz.learn(rows.where("train").select("text"), buckets, common)
    got = {r.doc_id: r for r in katz.score_texts(rows, model).collect()}
    want = by_recursion([t for i, t in enumerate(texts) if i % 5 != 1], texts)
    assert len(got) == len(texts)
    for i, (n, known, base, score) in enumerate(want):
        r = got[i]
        assert (r.n_tokens, r.n_known) == (n, known), texts[i]
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9, abs_tol=1e-9), texts[i]


def test_nothing_to_learn_or_score(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (only,) = katz.score_documents(rows, F.lit(False)).collect()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.score) == (3, 0, 0, 0)
    assert katz.score_documents(rows.limit(0), F.lit(True)).collect() == []


def test_odd_rows(spark):
    """Null, repeated and very large ids, and a very long text."""
    long = " ".join(f"w{i % 1000}" for i in range(1_000_000))
    big = (1 << 60) + 1
    rows = spark.createDataFrame([(None, "a b"), (big, "a"), (7, "a b"), (7, "a c"), (8, long)], "doc_id long, text string").coalesce(1)
    got = sorted(((r.doc_id, r.n_tokens, r.score) for r in katz.score_documents(rows, F.lit(True)).collect()), key=str)
    assert sorted(map(str, (r[:2] for r in got))) == sorted(map(str, [(None, 3), (big, 2), (7, 3), (7, 3), (8, 1_000_001)]))
    scores = {r[:2]: r[2] for r in got}
    want = by_recursion(["a b", "a", "a b", "a c", long], ["a b", "a", long])
    for k, (*_, score) in zip([(None, 3), (big, 2), (8, 1_000_001)], want):  # a million sums of terms that nearly cancel
        assert math.isclose(scores[k], score, rel_tol=1e-9, abs_tol=1e-10 * k[1]), (k, scores[k], score)
