"""Near vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm.embeddings import links, near_vectors
from cartwheel.llm.graph import components

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def all_pairs(rows, threshold):
    linked = {r[0]: set() for r in rows}
    good = [(i, np.array(v, np.float64), label) for i, v, label, _ in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    for i, x, a in good:
        for j, y, b in good:
            if i != j and a == b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                linked[i].add(j)
    root = {}
    for i in sorted(linked):
        todo = [i]
        while todo:
            if (k := todo.pop()) not in root:
                root[k] = i
                todo += linked[k]
    return {i: (len(linked[i]), root[i], root[i] == i) for i in linked}


@pytest.mark.parametrize("tile", [7, 2048])
def test_equals_all_pairs(spark, tile):
    rng = np.random.default_rng(3)
    rows = []
    for c in range(12):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * s).astype(np.float32).tolist() for s in (0, 0, 0.1, 0.15, 0.2, 0.25)]
    rows = [(i, v, i % 2 if i % 11 else None, "x") for i, v in enumerate(rows)]
    rows += [(100, None, 1, "x"), (101, [0.0] * 16, 1, "x"), (102, [float("nan")] * 16, 1, None), (103, [1.0, None], 1, "x"),
             (104, [], 0, "x"), (105, [1.0, 2.0], 0, "x"), (106, [2.0, 4.0], 0, "x"), (107, [float("inf"), 1.0], 0, "x")]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.97, tile).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == all_pairs(rows, 0.97)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bound_loses_no_pair():
    x = np.random.default_rng(5).normal(size=(300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = links(x, x, 0.8)
    assert set(zip(i, j)) == set(zip(*np.nonzero(np.einsum("ik,jk->ij", x, x) >= 0.8)))


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 200), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
