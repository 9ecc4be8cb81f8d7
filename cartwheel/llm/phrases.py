"""Phrases of two to four words that occur together more often than their parts suggest, per language.

1. Texts are cut into chunks where their own words say so: a new chunk begins at every word whose hash is
   a multiple of ``TRIGGER``, and the chunk before runs on for three more words.  So every phrase lies whole in a
   chunk, copied passages give the same chunks wherever they stand, and the dictionary of distinct chunks with
   their frequencies holds all that is to be counted.
2. Phrases are counted in the distinct chunks, weighted by the frequencies.  Those that begin in the last three
   words are left to the next chunk, so overlaps count once.  A phrase can only be frequent if all its word pairs
   are: pairs are counted first, by hash, and mark their bits in a filter of fixed size.  A full filter would
   let rare phrases through to the exact count, never lose a frequent one.
3. A phrase is scored by its weakest cut into two parts, and dropped if a longer one accounts for most of it.

Punctuation and line ends part pieces, which no phrase crosses; blanks and tabs part words; A-Z is put in lower
case.  Null texts have no words.  A null language counts as ``und``.  Rows need no ids, and repeated rows
count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import saved
from cartwheel.llm.words import joined_hashes, mixed, portions, split_words
from cartwheel.tables import read_table

LONGEST, TRIGGER = 4, 16
#: Fewest occurrences of a phrase, share of them (in percent) that a longer one must explain, and phrases returned per language.
FREQUENT, EXPLAINED, BEST = 30, 80, 2000
SCALE = 2_000_000
#: The filter has two to this many bits: 16 MB.
FILTER = 27
#: Characters of text that a task cuts at once; twice as many when it counts.
PORTION = 4 << 20
BLANK, BREAK = np.zeros(256, bool), np.zeros(256, bool)
BLANK[[9, 32]] = True
BREAK[list(b".,;:!?\n\v\f\r")] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32


def cut_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct chunks of each portion of texts: ``lang``, ``chunk`` (words joined by blanks), ``own`` (how many of its
    first words begin phrases that count here) and ``n``."""
    for batch in (b.iloc[rows] for b in batches for rows in portions(b["text"], PORTION)):
        words = split_words(batch["text"], between=BLANK | BREAK)
        count = len(words.hashes)
        data = np.frombuffer(words.joined, np.uint8)
        breaks = np.concatenate(([0], np.cumsum(BREAK[data])))
        begins = np.ones(count, bool)  # of a piece
        begins[1:] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
        piece = np.append(np.flatnonzero(begins), count)
        rest = np.repeat(piece[1:], np.diff(piece)) - np.arange(count)
        start = np.flatnonzero(begins | (words.hashes % np.uint64(TRIGGER) == 0) & (rest >= LONGEST))
        following = np.append(start[1:], count)
        last = rest[start] == following - start  # of its piece
        stop = following - 1 + np.where(last, 0, LONGEST - 1)
        # the same text with single blanks
        kept = np.ones(len(data), bool)
        kept[1:] = ~(BLANK[data[1:]] & BLANK[data[:-1]])
        place = np.concatenate(([0], np.cumsum(kept)))
        plain = _PLAIN[data[kept]].tobytes()
        texts = [plain[a:b] for a, b in zip(place[words.starts[start]].tolist(), place[words.ends[stop]].tolist())]
        lang = batch["lang"].to_numpy()[np.searchsorted(words.bounds, start, side="right") - 1]
        found = pd.DataFrame({"lang": lang, "chunk": texts, "own": following - start, "n": 1}).groupby(["lang", "chunk", "own"], sort=False, as_index=False)["n"].sum()
        yield found.assign(chunk=[c.decode() for c in found["chunk"]])


class Places:
    """All places of a batch of chunks where phrases begin: word hashes, whether phrases that begin there count, and how
    many words follow in the chunk, the first included."""

    def __init__(self, batch: pd.DataFrame):
        self.words = split_words(batch["chunk"], lower=False, between=BLANK | BREAK)
        self.row = np.repeat(np.arange(len(batch)), np.diff(self.words.bounds))
        at = np.arange(len(self.row))
        self.own = at - self.words.bounds[self.row] < batch["own"].to_numpy()[self.row]
        self.rest = self.words.bounds[self.row + 1] - at
        self.n = batch["n"].to_numpy()[self.row]
        self.lang = pd.util.hash_array(batch["lang"].to_numpy(object))[self.row]

    def keys(self, size: int) -> np.ndarray:
        """A hash of language and phrase for each place but the last ``size - 1``."""
        return mixed(joined_hashes(self.words.hashes, size) + self.lang[:max(0, len(self.row) - size + 1)])


def totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, and the sum of its ``n``."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    out = np.zeros(len(first), np.int64)
    np.add.at(out, which, n)
    return first, out


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (b.iloc[rows] for b in batches for rows in portions(b["chunk"], 2 * PORTION)):
        places = Places(batch)
        here = np.flatnonzero(places.own & (places.rest >= 2))
        keys = places.keys(2)[here]
        first, n = totals(keys, places.n[here])
        yield pd.DataFrame({"pair": keys[first].view(np.int64), "n": n})


def frequent_pairs(chunks: DataFrame, least: int) -> bytes:
    """The filter of pairs that occur ``least`` times or more, one bit for each value of the hash's lower bits."""
    pairs = (chunks.mapInPandas(count_pairs, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    bit = F.col("pair").bitwiseAND(F.lit((1 << FILTER) - 1))
    parts = pairs.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    out = np.zeros((1 << FILTER - 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.tobytes()


def count_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and of occurrences ``n``, for all that occur ``least`` times or more."""
    shared = chunks.sparkSession.sparkContext.broadcast(frequent_pairs(chunks, least))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in (b.iloc[rows] for b in batches for rows in portions(b["chunk"], 2 * PORTION)):
            places, langs = Places(batch), batch["lang"].to_numpy()
            low = places.keys(2) & np.uint64((1 << FILTER) - 1)
            pair = np.append(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1 > 0, False)
            good = places.own  # places where all pairs of the phrase are frequent
            for size in range(1, LONGEST + 1):
                if size > 1:
                    good = good & (places.rest >= size) & np.append(pair[size - 2:], np.zeros(size - 2, bool))
                here = np.flatnonzero(good)
                first, n = totals(places.keys(size)[here], places.n[here])
                at = here[first]
                text = [places.words.joined[a:b].decode() for a, b in zip(places.words.starts[at].tolist(), places.words.ends[at + size - 1].tolist())]
                yield pd.DataFrame({"lang": langs[places.row[at]], "phrase": text, "size": size, "n": n})

    return (chunks.mapInPandas(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def part(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def common_phrases(docs: DataFrame, least: int = FREQUENT, explained: int = EXPLAINED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by ``rank``: occurrences ``a`` of the phrase and ``l`` and ``r`` of the two parts of its weakest
    cut, words ``n`` of the language, and ``score``, floor(2000000 a / (l + r))."""
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = saved(texts.mapInPandas(cut_chunks, "lang string, chunk string, own int, n long")
                   .groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")), "phrase-chunks")
    counted = saved(count_phrases(chunks, least), "phrase-counts")
    longer = counted.where(F.col("size") > 1).withColumn("words", F.split("phrase", " "))

    cuts = (longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", part(F.col("words"), 1, F.col("cut")).alias("first"), part(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest")))
    of = lambda name, n: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    score = F.expr(f"(cast(a as decimal(28,0)) * {SCALE}) div (cast(l as decimal(28,0)) + r)")
    scored = (cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("m")))
    within = (longer.where(F.col("size") > 2).withColumn("size_within", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("size_within") + 1)))
              .groupBy("lang", part(F.col("words"), F.col("at"), F.col("size_within")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.expr(f"longer is null or cast(longer as decimal(28,0)) * 100 < cast(a as decimal(28,0)) * {explained}"))
    total = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    ranked = kept.select("lang", F.expr("row_number() over (partition by lang order by m.score desc, a desc, phrase)").alias("rank"), "phrase", "a", "m.l", "m.r", "m.score").where(F.col("rank") <= best)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def common_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of all documents."""
    return common_phrases(read_table(spark, folder, "documents"))
