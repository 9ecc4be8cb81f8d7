"""Benchmark matches against a search over every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from cartwheel.llm.decontamination import benchmark_matches


def by_every_window(docs, items):
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    bag = lambda w, n: Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    found = set()
    for d, text, *_ in docs:
        for i, item in items:
            n = min(5, len(words(item)))
            target = bag(words(item), n) if n else None
            for at in range(len(words(text))):
                window = bag(words(text)[at:at + len(words(item))], n)
                if target and sum((window & target).values()) >= 0.8 * sum((window | target).values()):
                    found.add((d, i))
    return found


def test_finds_exact_and_near_passages_only(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(n) for n in (15, 22, 40, 60, 120, 5)]
    docs = [(0, None), (1, ""), (2, "a b"), (3, " ".join(text(500)))]
    for k, item in enumerate(items):
        changed = list(item)
        changed[len(item) // 2] = "other"
        for version in (item, changed, item[: len(item) * 2 // 3], item[1:]):
            docs.append((len(docs), " ".join(text(37 + k) + version + text(90)).upper().replace(" W", ",\n w", 9)))
    docs.append((len(docs), " ".join(items[0] * 3)))
    docs = [(i, t, "x", 0) for i, t in docs]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(77, " ".join(items[2])), (78, None), (79, "too short"), (80, "W7"), (81, "a b"), (82, "B"), (83, "?!")]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string, item_id string, words int"), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == by_every_window(docs, bench)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got}) > 15


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    docs = one.withColumnRenamed("item_id", "doc_id")
    assert benchmark_matches(docs, none).collect() == []
    assert benchmark_matches(docs.limit(0), one).collect() == []


def test_no_pair_near_the_threshold_is_lost(spark):
    """Items in which two neighbouring words are changed, which leaves a similarity just above 0.8."""
    rng = random.Random(9)
    items, docs = [], []
    for i in range(400):
        item = [f"w{rng.randrange(5000)}" for _ in range(64)]
        changed = list(item)
        at = rng.randrange(5, 50)
        changed[at:at + 2] = "x", "y"
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(changed)))
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = by_every_pair(docs, items)
    assert len(want) > 350 and min(want.values()) < 0.83
    assert {r.doc_id for r in got} == set(want)


def by_every_pair(docs, items):
    """Similarity of each document to the item of its number, where it is high enough."""
    bag = lambda t: Counter(zip(*(t.split()[k:] for k in range(5))))
    like = {d: sum((bag(t) & bag(i)).values()) / sum((bag(t) | bag(i)).values()) for (d, t), (_, i) in zip(docs, items)}
    return {d: s for d, s in like.items() if s >= 0.8}
