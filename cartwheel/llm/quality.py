"""Text quality by a factorisation machine.

A document's features are its distinct words, hashed into buckets and valued by how often they occur, and
one bin for each statistic of its structure and for its stated length.  Every feature has a weight and a short
factor vector, and any two different features interact by the product of their vectors.  The sum over all pairs is half of (square of
sums minus sum of squares), so scoring takes time linear in the words.

Null and empty texts have structure bins only and get a score like any other.  Without labelled
rows every score is 0.5.  Rows are scored one by one, so repeated rows agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.labelled import TRAINING_ROWS, held_out, training_rows
from cartwheel.llm.words import portions, split_words
from cartwheel.tables import read_table

BUCKETS, BINS, FACTORS = 1 << 14, 10, 4
#: Scores from here on count as good.
GOOD = 0.3
# upper case, lower case and other letters, digits, line ends, blanks, signs
_KIND = np.array([0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b > 127 else 2 if 48 <= b <= 57
                  else 3 if b in (10, 13) else 4 if b in (9, 11, 12, 32) else 5 for b in range(256)])


def _share(x, n):
    return x / np.maximum(n, 1)


@dataclass
class Features:
    """Distinct word ``buckets`` of all texts in one array with the ``value`` of each, text ``i`` owning
    ``bounds[i]:bounds[i + 1]``, and a row of structure statistics for each text."""

    buckets: np.ndarray
    value: np.ndarray
    bounds: np.ndarray
    stats: np.ndarray

    def rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets, values and bounds of some of the texts."""
        own = [slice(self.bounds[r], self.bounds[r + 1]) for r in rows]
        return (np.concatenate([self.buckets[o] for o in own]), np.concatenate([self.value[o] for o in own]),
                np.concatenate(([0], np.cumsum(self.bounds[rows + 1] - self.bounds[rows]))))


def features(texts: pd.Series, n_chars: pd.Series) -> Features:
    words = split_words(texts)
    sizes, n = np.diff(words.bounds), len(texts)
    kinds = np.array([np.bincount(_KIND[np.frombuffer((t or "").encode(), np.uint8)], minlength=6) for t in texts]).reshape(n, 6)
    size = kinds.sum(1)
    distinct = np.array([len(np.unique(words.of(i))) for i in range(n)])
    twice = np.concatenate(([0], np.cumsum(np.concatenate((words.hashes[1:] == words.hashes[:-1], [False])))))
    repeats = twice[np.maximum(words.bounds[1:] - 1, words.bounds[:-1])] - twice[words.bounds[:-1]]
    stated = pd.to_numeric(n_chars).to_numpy(float, na_value=np.nan)
    stats = np.column_stack([
        np.log1p(size), np.log1p(np.where(np.isnan(stated), size, np.maximum(stated, 0))),
        _share(kinds[:, 0], kinds[:, 0] + kinds[:, 1]), _share(kinds[:, 2], size), _share(kinds[:, 3], size),
        _share(kinds[:, 5], size), _share(kinds[:, 5], sizes), _share(size, sizes), _share(distinct, sizes), _share(repeats, sizes)])
    owner = np.repeat(np.arange(n), sizes)
    seen, count = np.unique(owner * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    owner = seen // BUCKETS
    return Features((seen % BUCKETS).astype(np.int32), count / np.sqrt(sizes[owner]), np.searchsorted(owner, np.arange(n + 1)), stats)


@dataclass
class Machine:
    """Weights of one trained model: ``weights`` and ``factors`` by feature, words first and then the
    bins of each statistic, which ``edges`` part."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    edges: np.ndarray

    def bins(self, stats: np.ndarray) -> np.ndarray:
        """The feature that each statistic of each text falls into."""
        return np.column_stack([BUCKETS + k * (BINS + 1) + np.searchsorted(self.edges[k], stats[:, k], side="right")
                                for k in range(stats.shape[1])]).reshape(len(stats), stats.shape[1])

    def raw(self, buckets: np.ndarray, value: np.ndarray, bounds: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's output, and the sums of factors that its gradient needs again."""
        total = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[bounds])
        out = self.bias + total(self.weights[buckets] * value) + self.weights[bins].sum(1)
        sums = np.empty((len(bins), FACTORS))
        for f in range(FACTORS):
            v, b = self.factors[f][buckets] * value, self.factors[f][bins]
            sums[:, f] = total(v) + b.sum(1)
            out += 0.5 * (sums[:, f] ** 2 - total(v * v) - (b * b).sum(1))
        return out, sums

    def score(self, texts: pd.Series, n_chars: pd.Series) -> np.ndarray:
        out = [np.zeros(0)]
        for rows in portions(texts):
            x = features(texts.iloc[rows], n_chars.iloc[rows])
            out.append(self.raw(x.buckets, x.value, x.bounds, self.bins(x.stats))[0])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


def train(y: np.ndarray, x: Features, steps: int = 1500, batch: int = 64, rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """Fit on the logistic loss by whole passes that make at least ``steps`` mini-batches, with a step
    size for each weight from its own past gradients."""
    edges = np.quantile(x.stats, np.linspace(0, 1, BINS + 1)[1:], axis=0).T if len(y) else np.zeros((x.stats.shape[1], BINS))
    size, rng = BUCKETS + len(edges) * (BINS + 1), np.random.default_rng(7)
    share = (y.sum() + 1) / (len(y) + 2)
    m = Machine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.02, (FACTORS, size)), edges)
    if len(np.unique(y)) < 2:
        return m if len(y) else Machine(0.0, m.weights, 0 * m.factors, edges)
    bins = m.bins(x.stats)
    past = [np.full(size, 1e-6) for _ in range(FACTORS + 1)]

    def step(weights, gradient, seen):
        seen += gradient ** 2
        weights -= rate * gradient / np.sqrt(seen)

    for _ in range(-(-steps * batch // len(y))):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            mine, value, ends = x.rows(rows)
            out, sums = m.raw(mine, value, ends, bins[rows])
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows]) / len(rows)
            flat = bins[rows].ravel()
            row = np.concatenate((np.repeat(np.arange(len(rows)), np.diff(ends)), np.repeat(np.arange(len(rows)), bins.shape[1])))
            feature, value = np.concatenate((mine, flat)), np.concatenate((value, np.ones(len(flat))))
            pull = error[row] * value
            for f in range(FACTORS):
                gradient = np.bincount(feature, pull * (sums[row, f] - m.factors[f][feature] * value), size)
                step(m.factors[f], gradient + decay * m.factors[f] * (gradient != 0), past[f + 1])
            gradient = np.bincount(feature, pull, size)
            step(m.weights, gradient + decay * m.weights * (gradient != 0), past[0])
            m.bias -= rate * error.sum()
    return m


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Machine:
    """Learn ``labels.quality`` from up to ``rows`` labelled documents."""

    def extract(batches):
        for b in (b.iloc[rows] for b in batches for rows in portions(b["text"])):
            x = features(b["text"], b["n_chars"])
            own = [slice(i, j) for i, j in zip(x.bounds[:-1], x.bounds[1:])]
            yield pd.DataFrame({"y": b["y"], "words": [x.buckets[o].tobytes() for o in own], "value": [x.value[o].tobytes() for o in own], "stats": list(x.stats)})

    got = (training_rows(docs, labels, "quality", rows).select("y", "text", "n_chars")
           .mapInPandas(extract, "y int, words binary, value binary, stats array<double>").toPandas())
    if not len(got):
        return train(np.zeros(0), features(pd.Series([], dtype=object), pd.Series([], dtype=float)))
    words = [np.frombuffer(w, np.int32) for w in got["words"]]
    return train(got["y"].to_numpy(float), Features(np.concatenate(words), np.concatenate([np.frombuffer(v) for v in got["value"]]),
                                                    np.cumsum([0] + [len(w) for w in words]), np.array(got["stats"].tolist())))


def quality_score(text: Column | str, n_chars: Column | str, model: Machine) -> Column:
    """Score from 0 to 1, higher for better texts."""
    score = F.pandas_udf(lambda t, n: pd.Series(model.score(t, n)), "double")
    return score(text, n_chars)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score("text", "n_chars", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
