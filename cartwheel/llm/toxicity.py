"""Toxic passages by maximum-scoring segments.

Each word scores the log-odds of occurring in toxic rather than other texts, smoothed by a Dirichlet
prior in proportion to the word's overall frequency; words without clear evidence score a small
negative drift.  One linear scan finds every maximal segment of a text.  Chance segments of clean
texts follow an extreme-value law in score and text length, which turns the best segment of a text
into evidence that does not depend on its length, and a logistic curve turns that into a probability.

Null, empty and blank texts have no passages and the score of no evidence.  Without labelled rows of
both kinds every text scores the smoothed share of toxic labels (0.5 without any).  Each row is
scored by itself, so repeated rows agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.labelled import held_out, training_rows
from cartwheel.llm.words import SIGNS, portions, split_words
from cartwheel.tables import read_table

BUCKETS = 1 << 18
#: Weight of the prior in words, and the standard errors that a word's log-odds must stand from zero.
PRIOR, CLEAR = 2000.0, 3.0
#: Most labelled documents to learn from; rare toxic words need more of them than structure does.
LABELLED_ROWS = 30_000
#: What a word without clear evidence scores.
DRIFT = -0.05
#: Chance of a segment as good in a clean text below which it is reported as a passage.
SIGNIFICANT = 0.01
RESULT = "score double, passages array<struct<first_word:int,end_word:int,score:double,chance:double>>"


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in one pass over the positive scores."""
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest earlier with a lower sum before
    for p in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = p, p + 1, sums[p], sums[p + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, end, before, after, j))
                break
            start, before, back = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = back
    return [(a, b, float(after - before)) for a, b, before, after, _ in found]


@dataclass
class Lexicon:
    """Scores by word bucket; ``slope`` and ``base`` of the extreme-value law; the logistic curve."""

    scores: np.ndarray
    slope: float = 1.0
    base: float = 0.0
    curve: tuple[float, float] = (0.0, 0.0)

    def evidence(self, score: float, n: int) -> float:
        return self.slope * score - self.base - np.log(max(n, 1))

    def best(self, buckets: np.ndarray) -> tuple[float, list[tuple[int, int, float, float]]]:
        """The evidence of the best segment, and the significant passages with their chance."""
        found = [(a, b, s, self.evidence(s, len(buckets))) for a, b, s in segments(self.scores[buckets])]
        top = max([0.0, *(e for *_, e in found)])
        return top, [(a, b, s, c) for a, b, s, e in found if (c := float(-np.expm1(-np.exp(min(-e, 30))))) < SIGNIFICANT]

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * np.asarray(evidence), -30, 30)))


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Word scores from counts by bucket."""
    total = toxic + clean
    prior = PRIOR * (total + 0.01) / (total + 0.01).sum()
    odds = lambda c: np.log((c + prior) / (c.sum() + PRIOR - c - prior))
    score = odds(toxic) - odds(clean)
    return np.where(np.abs(score) >= CLEAR * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)), np.minimum(score, 8) + DRIFT, DRIFT)


def calibrated(scores: np.ndarray, clean: list[np.ndarray]) -> Lexicon:
    """Word scores with the extreme-value law that clean texts follow which gave no counts to them."""
    values, seen = np.unique(scores[np.concatenate(clean)], return_counts=True)
    low, high = 1e-6, 20.0  # the slope at which a clean text's expected growth is one
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (seen * np.exp(np.minimum(mid * values, 50))).sum() < seen.sum() else (low, mid)
    tops = [low * max((s for *_, s in segments(scores[t])), default=0.0) - np.log(max(len(t), 1)) for t in clean]
    return Lexicon(scores, low, float(np.mean(tops)) - 0.5772)


def learn(y: np.ndarray, texts: list[np.ndarray]) -> Lexicon:
    """Word scores from all texts.  The calibration comes from two halves, each scored by words
    learned from the other."""
    half = np.arange(len(y)) % 2 == 0
    if min(y[half].sum(), (1 - y[half]).sum(), y[~half].sum(), (1 - y[~half]).sum()) == 0:
        share = (y.sum() + 1) / (len(y) + 2)
        return Lexicon(np.full(BUCKETS, DRIFT), curve=(float(np.log(share / (1 - share))), 0.0))
    # a word counts once for each text that has it
    count = lambda keep: np.bincount(np.concatenate([np.unique(texts[i]) for i in np.flatnonzero(keep)]), minlength=BUCKETS).astype(float)
    counts = {(h, c): count((half == h) & (y == c)) for h in (True, False) for c in (0, 1)}
    evidence, parts = np.zeros(len(y)), []
    for h in (True, False):
        part = calibrated(log_odds(counts[h, 1], counts[h, 0]), [texts[i] for i in np.flatnonzero((half != h) & (y == 0))])
        parts.append(part)
        for i in np.flatnonzero(half != h):
            evidence[i] = part.best(texts[i])[0]
    lexicon = Lexicon(log_odds(counts[True, 1] + counts[False, 1], counts[True, 0] + counts[False, 0]),
                      float(np.mean([p.slope for p in parts])), float(np.mean([p.base for p in parts])))
    curve, terms = np.zeros(2), np.column_stack((np.ones(len(y)), evidence))
    for _ in range(50):  # Newton steps with a light ridge
        p = 1 / (1 + np.exp(-np.clip(terms @ curve, -30, 30)))
        curve += np.linalg.solve((terms * (p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(2), terms.T @ (y - p) - 0.1 * curve)
    lexicon.curve = tuple(curve)
    return lexicon


def _buckets(texts: pd.Series) -> list[np.ndarray]:
    words = split_words(texts, between=SIGNS)
    return np.split((words.hashes % np.uint64(BUCKETS)).astype(np.int32), words.bounds[1:-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """Learn ``labels.toxic`` from up to ``rows`` labelled documents."""

    def extract(batches):
        for b in (b.iloc[rows] for b in batches for rows in portions(b["text"])):
            yield pd.DataFrame({"doc_id": b["doc_id"], "y": b["y"], "words": [w.tobytes() for w in _buckets(b["text"])]})

    got = (training_rows(docs, labels, "toxic", rows).select("doc_id", "y", "text")
           .mapInPandas(extract, "doc_id long, y int, words binary").toPandas().sort_values(["y", "doc_id"]))
    return learn(got["y"].to_numpy(float), [np.frombuffer(w, np.int32) for w in got["words"]])


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """A struct of ``score`` (0 to 1, higher for likelier toxic) and the significant ``passages``,
    each with the positions of its first word and of the word after its last."""

    @F.pandas_udf(RESULT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        each = [lexicon.best(b) for rows in portions(texts) for b in _buckets(texts.iloc[rows])]
        return pd.DataFrame({"score": lexicon.probability([e for e, _ in each]),
                             "passages": [[{"first_word": a, "end_word": b, "score": s, "chance": c} for a, b, s, c in p] for _, p in each]})

    return scored(text)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    lexicon = fit(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text", lexicon).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages"))
