"""Near documents against all pairs of shingle sets."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from cartwheel.llm import jaccard
from tests.helpers import data_dir


def all_pairs(rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.mark.parametrize("limits", [{}, {"PART": 500, "KEY_POINTS": 20}])
def test_equals_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard, name, value)
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "One", "a b c", "A b\tc", "a b c d e", "x\x1cy b c d e"]
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 12, 60, 200, 400]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 45)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = jaccard.near_documents(spark.createDataFrame(rows, "doc_id long, text string, id int, n int")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows)


def test_equals_all_pairs_on_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    got = jaccard.near_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_no_documents(spark):
    assert jaccard.near_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_skips_no_allowed_pair():
    rng = np.random.default_rng(2)
    counts = np.sort(rng.poisson(3, (200, jaccard.GROUPS)).astype(np.uint8), axis=0)
    n = counts.sum(1, dtype=np.int64)
    i, j = np.tril_indices(200, -1)
    near = jaccard.allowed(n, counts, i, j, 80) & (n[j] * 100 >= 80 * n[i])
    assert set(zip(*jaccard.tree_pairs(n, counts, 80))) >= set(zip(i[near], j[near]))


def test_links_many_versions_of_a_very_long_text(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(19000)]
    rows = [(i, " ".join(base[:900 * i] + [f"v{i}"] + base[900 * i:])) for i in range(20)]
    got = jaccard.near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in range(20)}


def test_copies_without_an_id_take_part(spark):
    text = [f"w{i}" for i in range(60)]
    near = " ".join([*text, "more"])
    rows = [(2 ** 60 + 1, " ".join(text)), (None, " ".join(text)), (2 ** 60 + 3, " ".join(text)), (2 ** 60, near), (None, "alone")]
    got = jaccard.near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.n_shingles > 1) == [(0, 2 ** 60), (2 ** 60, 2 ** 60), (2 ** 60 + 1, 2 ** 60), (2 ** 60 + 3, 2 ** 60)]


@pytest.mark.parametrize("size", [1, 3, 6, 7, 40])
def test_a_large_key_over_several_batches_is_connected(monkeypatch, size):
    monkeypatch.setattr(jaccard, "KEY_POINTS", 5)
    counts = [np.eye(jaccard.GROUPS, dtype=np.uint8)[i].tobytes() for i in range(26)]  # no two of them may be linked
    rows = pd.DataFrame({"key": [1] * 2 + [4] * 20 + [6] * 4, "id": range(26), "n": 1, "counts": counts})
    out = pd.concat(jaccard.same_key((rows.iloc[i:i + size] for i in range(0, 26, size)), 80))
    root = jaccard.local_roots(out["a"].to_numpy(np.int64), out["b"].to_numpy(np.int64), 26)
    assert root.tolist() == [0, 1, *[2] * 20, *range(22, 26)]
