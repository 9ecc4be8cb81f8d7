"""Documents that share most of their word shingles, joined through bounds on shingle counts.

1. Documents with the same shingle set become one representative.
2. Each representative's shingles are hashed into 64 groups; the group counts are a point.  The
   overlap of two sets is at most the sum of the smaller counts.  Points are dealt to tasks by keys
   of three minimum hashes each: two sets at the threshold of 0.8 share none of the 30 keys about
   once in two billion pairs, and closer ones less often still.  Among the points of a key an R-tree of
   count boxes finds the pairs whose bound allows a link.
3. Groups of documents connected by such pairs are compared by their full sets.  Large groups are
   split, and every two parts meet in one task of bounded size.
Tasks return which documents hang together and never list all pairs of a group.

Words are runs without ASCII white space, A-Z in lower case.  A document with fewer than five words is
one shingle; null and blank texts have none and link with nothing.  Every row is kept, and rows that
repeat an id count as one document.  Rows without an id are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import components, local_roots, saved
from cartwheel.llm.words import mixed, portions, shingle_sets, split_words
from cartwheel.tables import read_table

WIDTH, PERCENT = 5, 80
GROUPS, KEYS, ROWS = 64, 30, 3
#: Points of one key that are searched together; the members of a larger key count as connected until their sets are compared.
KEY_POINTS = 4096
#: Points in a leaf of the tree, and shingles that a comparing task takes from either part.
LEAF, PART = 16, 1 << 21
_SALT = mixed(np.arange(1, KEYS * ROWS + 1, dtype=np.uint64))[:, None]
_FACTOR = mixed(np.arange(1001, KEYS * ROWS + 1001, dtype=np.uint64))[:, None] | np.uint64(1)


def signature(shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Group counts, and one key for every three minimum hashes.  Counts beyond a byte make all
    counts 255, which bounds nothing."""
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
    counts = np.full(GROUPS, 255) if counts.max() >= 255 else counts
    least = np.full(KEYS * ROWS, np.uint64((1 << 64) - 1))
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, ((shingles[at:at + 1024] ^ _SALT) * _FACTOR).min(1))
    bands = least.reshape(KEYS, ROWS)
    keys = np.arange(KEYS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys + bands[:, k])
    return counts.astype(np.uint8).tobytes(), keys.view(np.int64)


def document_id() -> Column:
    """``doc_id``, or where it is null a number made from the text, above 2^62 so that usual ids come first."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", made)


def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (b.iloc[rows] for b in batches for rows in portions(b["text"])):
        out = []
        for doc_id, named, s in zip(batch["doc_id"], batch["named"], shingle_sets(split_words(batch["text"]), WIDTH)):
            counts, keys = signature(s) if len(s) else (b"", [])
            out.append((doc_id, named, len(s), int(mixed(s).sum().view(np.int64)), int(mixed(~s).sum().view(np.int64)), counts, keys))
        yield pd.DataFrame(out, columns=["doc_id", "named", "n", "k1", "k2", "counts", "keys"])


def needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap that links sets of these sizes."""
    return -(-percent * (n + m) // (100 + percent))


def tree_pairs(n: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose summed smaller counts allow a link.  Points come in order of size, so a
    leaf box holds similar sizes; a box whose upper corner overlaps a point too little is skipped whole."""
    starts = np.arange(0, len(n), LEAF)
    corner = np.maximum.reduceat(counts, starts)
    a, b = [], []
    for i in range(len(n)):
        near = (n[starts] * percent <= n[i] * 100) & (starts <= i)  # partners no larger than the point itself
        leaves = np.flatnonzero(near)
        bound = np.minimum(counts[i], corner[leaves]).sum(1, dtype=np.int64)
        leaves = leaves[(bound >= needed(n[i], n[starts[leaves]], percent)) | (counts[i, 0] == 255) & (corner[leaves, 0] == 255)]
        j = (starts[leaves][:, None] + np.arange(LEAF)).ravel()
        j = j[j < i]
        j = j[allowed(n, counts, np.full(len(j), i), j, percent)]
        a.append(np.full(len(j), i))
        b.append(j)
    return np.concatenate(a), np.concatenate(b)


def allowed(n: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    bound = np.minimum(counts[a], counts[b]).sum(1, dtype=np.int64)
    return (bound >= needed(n[a], n[b], percent)) | (counts[a, 0] == 255) & (counts[b, 0] == 255)


def connected(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Which points of whole keys may be linked: each with the smallest id it reaches."""
    key, n, ids = rows["key"].to_numpy(), rows["n"].to_numpy(np.int64), rows["id"].to_numpy()
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(-1, GROUPS)
    edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
    sizes, a, b = np.diff(edge), [], []
    small = np.repeat(sizes <= LEAF, sizes)
    for d in range(1, LEAF):  # small keys: all at once, by distance
        i = np.flatnonzero((key[d:] == key[:-d]) & small[d:]) if d < len(key) else np.zeros(0, np.int64)
        i = i[allowed(n, counts, i, i + d, percent)]
        a.append(i)
        b.append(i + d)
    for start, size in zip(edge[:-1][sizes > LEAF], sizes[sizes > LEAF]):
        part = slice(start, start + size)
        x, y = tree_pairs(n[part], counts[part], percent) if size <= KEY_POINTS else (np.zeros(size - 1, np.int64), np.arange(1, size))
        a.append(x + start)
        b.append(y + start)
    a, b = np.concatenate(a), np.concatenate(b)
    kinds, which = np.unique(ids, return_inverse=True)
    root = local_roots(which[a], which[b], len(kinds))
    moved = root != np.arange(len(kinds))
    return pd.DataFrame({"a": kinds[moved], "b": kinds[root[moved]]})


def same_key(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """``connected`` over batches sorted by key; the last key of a batch waits for the next one."""
    rest, crowded = None, None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if crowded is not None:
            more = int(np.searchsorted(batch["key"].to_numpy(), crowded, side="right"))
            yield pd.DataFrame({"a": batch["id"].iloc[1:more], "b": batch["id"].iloc[0]})
            if more == len(batch):
                rest = batch.iloc[:1]
                continue
            batch, crowded = batch.iloc[more:], None
        last = int(np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1])) if len(batch) else 0
        rest = batch.iloc[last:]
        if len(rest) > KEY_POINTS:  # too large to be searched: connected through its first point, which stays for those to come
            yield pd.DataFrame({"a": rest["id"].iloc[1:], "b": rest["id"].iloc[0]})
            rest, crowded = rest.iloc[:1], rest["key"].iloc[0]
        if last:
            yield connected(batch.iloc[:last], percent)
    if rest is not None and len(rest):
        yield connected(rest, percent)


def set_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough of the linked pairs to connect all that are linked.  Of sets linked to one hub, no two
    need to be compared; all others are compared with every set."""
    n, size = len(sets), np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order, holds = np.argsort(shingle, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    owner, begins = np.repeat(np.arange(n), size)[order], np.concatenate(([0], np.cumsum(size)))

    def linked(i: int) -> np.ndarray:
        mine = shingle[begins[i]:begins[i + 1]]
        lengths = holds[mine + 1] - holds[mine]
        at = np.repeat(holds[mine] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owner[at], minlength=n)
        return np.flatnonzero((shared > 0) & (100 * shared >= percent * (size + size[i] - shared)))

    tried = {i: linked(i) for i in np.linspace(0, n - 1, min(n, 8)).astype(int).tolist()}
    star = tried[max(tried, key=lambda i: len(tried[i]))]
    rows = tried | {i: linked(i) for i in np.setdiff1d(np.arange(n), star).tolist() if i not in tried}
    return np.concatenate([np.full(len(x), i) for i, x in rows.items()]), np.concatenate(list(rows.values()))


def near_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For each document ``n_shingles`` and ``component_id``, the smallest ``document_id`` that links reach."""
    texts = docs.select(document_id().alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    every = saved(texts.mapInPandas(points, "doc_id long, named boolean, n int, k1 long, k2 long, counts binary, keys array<long>"), "shingle-points")
    kinds = saved(every.where("n > 0").groupBy("k1", "k2", "n").agg(F.min(F.struct("doc_id", "counts", "keys")).alias("m"))
                  .select("k1", "k2", "n", F.col("m.doc_id").alias("id"), "m.counts", "m.keys"), "shingle-sets")
    keyed = kinds.select(F.explode("keys").alias("key"), "id", "n", "counts").repartition("key").sortWithinPartitions("key", "n", "id")
    maybe = components(keyed.mapInPandas(lambda b: same_key(b, percent), "a long, b long")).withColumnRenamed("component", "candidate")

    sized = maybe.join(kinds.select("id", "n"), "id")
    parts = sized.groupBy("candidate").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    dealt = (sized.join(parts, "candidate").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .join(texts.select(F.col("doc_id").alias("id"), "text"), "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("candidate", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "id", "text"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id", ignore_index=True)
        a, b = set_links(shingle_sets(split_words(rows["text"]), WIDTH), percent)
        ids, root = rows["id"].to_numpy(), local_roots(a, b, len(rows))
        return pd.DataFrame({"a": ids, "b": ids[root]}).query("a != b")

    whole = components(dealt.groupBy("candidate", "one", "two").applyInPandas(compare, "a long, b long"))
    named = kinds.select("k1", "k2", "n", "id").join(whole, "id", "left").select("k1", "k2", "n", F.coalesce("component", "id").alias("component_id"))
    return (every.select("doc_id", "named", "n", "k1", "k2").join(named, ["k1", "k2", "n"], "left")
            .select(F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_documents(read_table(spark, folder, "documents"))
