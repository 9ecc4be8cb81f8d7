"""Quality and toxicity scores on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartwheel.llm import quality, toxicity


def test_scores_separate_texts_and_accept_odd_rows(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    docs, labels = [(9001, None, None), (9002, "", 0), (9003, " \n", 3)], [(9001, None, None)]
    for i in range(400):
        bad = i % 4 == 0
        text = rng.choices(words, k=60) + ["awful"] * (4 * bad)
        docs.append((i, " ".join(text) + " %%%" * (20 * bad), 400))
        labels.append((i, int(not bad), int(bad)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, n_chars long").withColumn("y", F.lit("x"))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for marks in (labels, labels.limit(0)):
        good, lexicon = quality.fit(docs, marks), toxicity.fit(docs, marks)
        got = docs.select("doc_id", quality.quality_score("text", "n_chars", good).alias("q"), toxicity.toxicity("text", lexicon)["score"].alias("t")).collect()
        assert len(got) == 403 and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in got)
        if marks is labels:
            assert all((r.q >= quality.GOOD) == (r.doc_id % 4 > 0) == (r.t < 0.5) for r in got if r.doc_id < 9000)


def test_segments_are_maximal():
    assert toxicity.segments(np.array([])) == []
    assert [(a, b) for a, b, _ in toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))] == [(0, 1), (2, 3), (4, 11)]


def test_machine_sums_over_pairs_of_different_features():
    texts = pd.Series(["word word", "one two one three", None, "", "a " * 50 + "b"])
    x, rng = quality.features(texts, pd.Series([9, 17, None, 0, 101])), np.random.default_rng(1)
    size = quality.BUCKETS + x.stats.shape[1] * (quality.BINS + 1)
    machine = quality.Machine(0.3, rng.normal(size=size), rng.normal(size=(quality.FACTORS, size)), np.quantile(x.stats, np.linspace(0, 1, quality.BINS), axis=0).T)
    bins = machine.bins(x.stats)
    got = machine.raw(x.buckets, x.value, x.bounds, bins)[0]
    for i, text in enumerate(texts):
        own = slice(x.bounds[i], x.bounds[i + 1])
        assert own.stop - own.start == len(set((text or "").split()))
        has = dict(zip(x.buckets[own].tolist(), x.value[own])) | {b: 1.0 for b in bins[i].tolist()}
        want = machine.bias + sum(machine.weights[f] * v for f, v in has.items())
        want += sum(machine.factors[:, f] @ machine.factors[:, g] * has[f] * has[g] for f in has for g in has if f < g)
        assert abs(got[i] - want) < 1e-9


def test_held_out_labels_and_repeated_rows_change_nothing(spark):
    """Labels of held-out documents are turned round; an empty table gives no scores."""
    docs = spark.createDataFrame([(i, f"good text {i % 7}" if i % 3 else f"bad text {i % 7}", 10) for i in range(120)], "doc_id long, text string, n_chars long")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    turned = labels.withColumn("aside", quality.held_out()).select("doc_id", *[F.when(F.col("aside"), 1 - F.col(c)).otherwise(F.col(c)).alias(c) for c in ("quality", "toxic")])
    scores = []
    for marks in (labels, turned):
        good, lexicon = quality.fit(docs, marks), toxicity.fit(docs, marks)
        scored = lambda d: d.select("doc_id", quality.quality_score("text", "n_chars", good).alias("q"), toxicity.toxicity("text", lexicon)["score"].alias("t"))
        scores.append({tuple(r) for r in scored(docs.union(docs)).collect()})
        assert scored(docs.limit(0)).collect() == []
    assert scores[0] == scores[1] and len(scores[0]) == 120
