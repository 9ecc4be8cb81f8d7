"""Near-duplicate vectors by cosine, compared in tiles of 8-bit codes.

Equal vectors of a label first become one representative with a count.  A label's representatives
are dealt into tiles by a hash, and every pair of tiles is one task of bounded size.  There each unit
vector x is rounded to s*q, with q in -127..127, and its rounding error e = |x - s*q| is kept.  The
product of two vectors is then at most s1*s2*(q1.q2) + e1 + e2 + 3*e1*e2, so only pairs for which this
bound reaches the threshold are computed again in double precision.  No link is lost, and none below
the threshold is made.  A task returns link counts and the smallest id that each vector reaches, never
its pairs.

Vectors that are null, empty, zero or hold null or non-finite components, and those without a label,
link with nothing; so do vectors of different lengths.  Each row counts as a vector of its own, so
repeated rows link with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import components, local_roots, saved
from cartwheel.tables import read_table

THRESHOLD, TILE = 0.98, 2048


def codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what rounding lost."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(x - q * scale[:, None], axis=1) + 1e-12


def links(x: np.ndarray, y: np.ndarray, threshold: float, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with x[i].y[j] >= threshold, for unit vectors."""
    (qx, sx, ex), (qy, sy, ey) = codes(x), codes(y)
    exact = np.float32 if x.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # holds the integer products
    across, found = qy.astype(exact).T, []
    for at in range(0, len(x), rows):
        part = slice(at, at + rows)
        bound = (qx[part].astype(exact) @ across) * sx[part, None] * sy + ex[part, None] * (1 + 3 * ey) + ey
        i, j = np.nonzero(bound >= threshold - 1e-5)  # the margin covers the rounding of this line
        for k in range(0, len(i), 1 << 17):
            a, b = i[k:k + (1 << 17)] + at, j[k:k + (1 << 17)]
            near = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            found.append((a[near], b[near]))
    return tuple(np.concatenate([f[k] for f in found] + [np.zeros(0, np.int64)]).astype(np.int64) for k in (0, 1))


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """For each row of ``vec_id``, ``embedding`` and ``label``: ``n_links``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (the component's own row)."""
    value = F.col("embedding").cast("array<double>")
    fit = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
           & F.exists(value, lambda v: v != 0))
    rows = vectors.select("vec_id", "embedding", "label", F.when(fit, F.xxhash64("label", "embedding")).alias("k1"),
                          F.xxhash64(F.lit(1), "embedding", "label").alias("k2"))
    kinds = saved(rows.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label")), "vectors")
    group = ["label", "length"]
    sized = kinds.withColumn("length", F.size("embedding"))
    tiles = sized.groupBy(*group).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = (sized.join(tiles, group).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(*group, F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "id", "copies", "embedding"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x = np.array(rows["embedding"].tolist(), np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        if rows["one"][0] == rows["two"][0]:
            a, b = links(x, x, threshold)
            a, b = a[a < b], b[a < b]
        else:
            left, right = (np.flatnonzero(rows["tile"] == rows[side][0]) for side in ("one", "two"))
            a, b = links(x[left], x[right], threshold)
            a, b = left[a], right[b]
        n, copies, ids = len(rows), rows["copies"].to_numpy(), rows["id"].to_numpy()
        count = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        linked = count > 0
        return pd.DataFrame({"id": ids[linked], "links": count[linked].astype(np.int64), "root": ids[local_roots(a, b, n)][linked]})

    found = saved(dealt.groupBy(*group, "one", "two").applyInPandas(compare, "id long, links long, root long"), "vector-links")
    whole = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    kinds = kinds.select("k1", "k2", "id", "copies").join(counted, "id", "left").join(whole, "id", "left")
    return (rows.select("vec_id", "k1", "k2").join(kinds, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all labelled embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
