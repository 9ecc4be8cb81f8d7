"""Log-probability of texts under a word bigram model with Katz backoff.

Counts of up to five are discounted by Good-Turing, in words and in pairs.  The probability of a word
after another is the pair's discounted share where the pair was seen in training, and otherwise the
word's own probability times the backoff weight of the word before, which is exactly what makes the sum
over all words, with one for all unknown words, equal to one.

The recursion of a token is a sum of table entries: log P(w) + log weight(v), plus, if the pair (v, w)
is stored, what it gains over that.  So a text's score is the sum of one entry for each of its words and
pairs.

1. Tasks count the pairs of their texts and deal them out by the second word, where all that is to be known of
   that word comes together.  Totals are stored by the first word, packed in arrays: this is the model.
2. Words and pairs of the texts meet the stored pairs bucket by bucket.  A bucket holds all pairs of its first
   words, so their backoff weights are found there and then.
3. Pairs of very frequent words are dealt out one by one, so no bucket has to hold them all.  What is frequent enough to
   make up a fixed share of the corpus is little, whatever its size; every task gets a list of it and asks no bucket.

Words are runs without ASCII white space, A-Z in lower case, and every text ends with an end mark,
which counts as a token.  Null, empty and blank texts consist of it alone.  With nothing to learn
from, every token is unknown.  Rows are scored one by one, so repeated ids and null ids stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import saved
from cartwheel.llm.words import mixed, portions, split_words
from cartwheel.tables import read_table

#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Bytes of text for each bucket.
BUCKET_BYTES = 8 << 20
#: Words and pairs are on every task's list if they occur at least once in so many bytes of text: fewer than half as many fit.
COMMON_BYTES = 12 << 20
#: Pairs of a word are dealt out one by one if it makes up one token in so many, as estimated from about ``SAMPLE`` texts.  This
#: decides where counts are added up, not what they are.
CROWDED, SAMPLE = 512, 4000
#: Characters of text that a task handles at once when it deals out n-grams; twice as many when it counts them.
PORTION = 2 << 20
START, END = 1, 2
PAIRS = "bucket int, ones binary, runs binary, twos binary, n binary, n_word binary, stats array<bigint>"
#: Buckets of rows that hold statistics, common words and common pairs.
STATS, WORDS, COMMON_PAIRS = -1, -2, -3
_ID, _STEP = np.uint64((1 << 48) - 1), np.uint64(0x9E3779B97F4A7C15)


def word_key(words: np.ndarray) -> np.ndarray:
    return mixed(words + np.uint64(1 << 50))


def pair_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * _STEP + words)


def place_in(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each id stands in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(ids), -1)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[at] == ids, at, -1)


def sequences(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """48-bit word ids of all texts, each between a start and an end mark, and where texts begin."""
    words = split_words(texts)
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    out = np.full(bounds[-1], END, np.uint64)
    out[bounds[:-1]] = START
    inner = np.ones(len(out), bool)
    inner[bounds[:-1]] = inner[bounds[1:] - 1] = False
    out[inner] = words.hashes & _ID
    return out, bounds


def packed(values: np.ndarray) -> bytes:
    """As many bytes of each value as the largest one needs, after their number; all first bytes come first, so that those that are
    mostly zero compress to nothing."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(rows: pd.Series | list[bytes]) -> np.ndarray:
    """The values of all rows in one array."""
    out = [np.zeros((0, 8), np.uint8)]
    for data in filter(None, rows):
        out.append(np.zeros(((len(data) - 1) // data[0], 8), np.uint8))
        out[-1][:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return np.concatenate(out).view("<u8").ravel()


def in_buckets(bucket: np.ndarray, one: np.ndarray, two: np.ndarray, n: np.ndarray, n_word: np.ndarray | None = None) -> pd.DataFrame:
    """A row of ``PAIRS`` for each bucket; words ``one`` that repeat are stored once."""
    order = np.lexsort((one, bucket))
    bucket, one, two, n = bucket[order], one[order], two[order], n[order]
    edge = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else [0]
    out = []
    for a, b in zip(edge[:-1], edge[1:]):
        first = np.flatnonzero(np.concatenate(([True], one[a + 1:b] != one[a:b - 1])))
        out.append((bucket[a], packed(one[a:b][first]), packed(np.diff(first, append=b - a)), packed(two[a:b]), packed(n[a:b]),
                    packed(n_word[order][a:b]) if n_word is not None else b"", None))
    return pd.DataFrame(out, columns=[c.split()[0] for c in PAIRS.split(", ")])


def out_of_buckets(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """The arrays ``one``, ``two``, ``n`` and ``n_word`` of all rows."""
    return (np.repeat(unpacked(rows["ones"]), unpacked(rows["runs"]).astype(np.int64)), unpacked(rows["twos"]),
            unpacked(rows["n"]).astype(np.int64), unpacked(rows["n_word"]).astype(np.int64))


def totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place of each distinct key, the sum of its ``n``, and which key each place has."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    out = np.zeros(len(first), np.int64)
    np.add.at(out, which, n)
    return first, out, which


def seen(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... up to one more than are discounted."""
    return np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]


class Layout:
    """Which bucket a pair belongs to: that of its leading word, or one of its own if the word is crowded."""

    def __init__(self, buckets: int, crowded: np.ndarray):
        self.buckets, self.crowded = buckets, np.unique(np.append(crowded.astype(np.uint64), np.array([START, END], np.uint64)))

    def bucket(self, leading: np.ndarray, pair: np.ndarray) -> np.ndarray:
        keys = np.where(place_in(leading, self.crowded) >= 0, pair, word_key(leading))
        return ((keys >> np.uint64(12)) % np.uint64(self.buckets)).astype(np.int32)


def crowded_words(texts: DataFrame, rows: int) -> np.ndarray:
    """Words that make up one token in ``CROWDED`` or more of a sample: no more than ``CROWDED``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[part] for b in batches for part in portions(b["text"])):
            words, n = np.unique(sequences(batch["text"])[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n, "of": n.sum()})[n * 8 * CROWDED >= n.sum()]

    sample = texts.sample(min(1.0, SAMPLE / max(rows, 1)), seed=5).mapInPandas(count, "word long, n long, of long")
    # every portion tells its own tokens with each word, so shares are upper bounds where a word is rare in some portions
    shares = sample.groupBy("word").agg((F.sum("n") / F.sum("of")).alias("share")).where(F.col("share") * CROWDED >= 1)
    return shares.orderBy(F.desc("share")).limit(CROWDED).toPandas()["word"].to_numpy(np.int64).view(np.uint64)


def count_pairs(texts: DataFrame, layout: Layout, common: int) -> DataFrame:
    """``PAIRS`` by first word: how often each pair and its second word occur (0 where this is crowded).  Further rows hold words and pairs
    that occur ``common`` times, and sums for the whole corpus."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in portions(batch["text"], 2 * PORTION):
                ids, bounds = sequences(batch["text"].iloc[rows])
                here = np.delete(np.arange(1, len(ids)), bounds[1:-1] - 1)
                keys = pair_key(ids[here - 1], ids[here])
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                word, before = ids[here[first]], ids[here[first] - 1]
                yield in_buckets(layout.bucket(word, keys), word, before, n)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        word, before, n, _ = out_of_buckets(rows)
        first, n, _ = totals(pair_key(before, word), n)
        word, before = word[first], before[first]
        crowd = place_in(word, layout.crowded)
        alone, n_alone, which = totals(word, n)
        own = crowd[alone] < 0
        n_word = np.where(crowd < 0, n_alone[which], 0)
        stats = np.concatenate((seen(n), seen(n_alone[own]), [own.sum(), n.sum()], np.bincount(crowd[crowd >= 0], n[crowd >= 0], len(layout.crowded)).astype(np.int64)))
        out = in_buckets(layout.bucket(before, pair_key(before, word)), before, word, n, n_word)
        often, known = n >= common, own & (n_alone >= common)
        more = [in_buckets(np.full(often.sum(), COMMON_PAIRS), before[often], word[often], n[often], n_word[often]),
                in_buckets(np.full(known.sum(), WORDS), word[alone][known], word[alone][known], n_alone[known])]
        return pd.concat([x for x in (out, *more, pd.DataFrame({"bucket": [STATS], "stats": [stats]})) if len(x)])

    return texts.mapInPandas(pairs, PAIRS).groupBy("bucket").applyInPandas(add_up, PAIRS)


def good_turing(seen: dict[int, int]) -> list[float]:
    """Factors for counts 1 to ``DISCOUNTED``, from how many types were seen r times.  Where these are too few
    or too uneven to give a factor between 0 and 1, the count stays as it is."""
    n = lambda r: seen.get(r) or 0
    rest = (DISCOUNTED + 1) * n(DISCOUNTED + 1) / n(1) if n(1) else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n(r + 1) / n(r) / r - rest) / (1 - rest) if n(r) and rest < 1 else 1.0
        out.append(factor if 0 < factor < 1 else 1.0)
    return out


def discounted(n: np.ndarray, factors: list[float]) -> np.ndarray:
    return n * np.array([1.0, *factors, 1.0])[np.minimum(n, DISCOUNTED + 1)]


class Model:
    """Stored pairs and what all tasks need to know to use them: ``tokens`` and ``types`` of the training texts, discount factors,
    and the common words (``words``, sorted, with their counts ``n`` and log backoff ``weight``)."""

    def __init__(self, pairs: DataFrame, layout: Layout):
        self.pairs, self.layout = pairs, layout
        sums = dict(pairs.where(F.col("bucket") == STATS).select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect())
        stats = np.array([sums.get(i, 0) for i in range(2 * DISCOUNTED + 4 + len(layout.crowded))], np.int64)
        of_pairs, of_words, (types, tokens), crowd = np.split(stats, [DISCOUNTED + 1, 2 * DISCOUNTED + 2, 2 * DISCOUNTED + 4])
        of_words = of_words + seen(crowd[crowd > 0])
        self.types, self.tokens = int(types + (crowd > 0).sum()), int(tokens)
        factors = lambda counts: good_turing(dict(enumerate(counts.tolist(), 1)))
        self.one, self.two = factors(of_words), factors(of_pairs)
        kept = self.tokens - sum(r * of_words[r - 1] * (1 - f) for r, f in enumerate(self.one, 1))
        self.whole = max(self.tokens, kept + 1)  # one token at least is left for unknown words
        self.unknown = float(np.log10((self.whole - kept) / self.whole))
        self.crowd = crowd
        rows = pairs.where(F.col("bucket") == WORDS).toPandas()
        words, _, n, _ = out_of_buckets(rows)
        order = np.argsort(words := np.concatenate((words, layout.crowded)))
        self.words, self.n = words[order], np.concatenate((n, crowd))[order]
        self.weight = self._weights()

    def __getstate__(self) -> dict:
        """What tasks get: everything but the table."""
        return self.__dict__ | {"pairs": None}

    def shares(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, n_word: np.ndarray, n_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each pair's second word after the first, and alone."""
        crowd = place_in(word, self.layout.crowded)
        return discounted(n, self.two) / (n_before + 1), discounted(np.where(crowd < 0, n_word, self.crowd[crowd]), self.one) / self.whole

    def _before(self) -> np.ndarray:
        """How often each common word stands before another: a start mark comes as often as an end mark."""
        return np.where(self.words == START, self.n[self.words == END], self.n)

    def _weights(self) -> np.ndarray:
        """Log backoff weights of the common words, summed over all buckets."""

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in (b.iloc[part] for b in batches for part in portions(b["twos"])):
                before, word, n, n_word = out_of_buckets(rows)
                at = place_in(before, self.words)
                i = np.flatnonzero(at >= 0)
                after, alone = self.shares(before[i], word[i], n[i], n_word[i], self._before()[at[i]])
                total = np.column_stack([np.bincount(at[i], x, len(self.words)) for x in (after, alone)])
                some = np.flatnonzero(total[:, 0])
                yield pd.DataFrame({"at": some, "after": total[some, 0], "alone": total[some, 1]})

        got = self.pairs.where(F.col("bucket") >= 0).mapInPandas(sums, "at int, after double, alone double").groupBy("at").agg(F.sum("after"), F.sum("alone")).toPandas().to_numpy(float)
        out = np.zeros(len(self.words))
        out[got[:, 0].astype(int)] = np.log10((1 - got[:, 1]) / (1 - got[:, 2]))
        return out

    def entries(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the words and pairs in ``rows``, what each adds to a score beyond an unknown word, and counts of the words
        (0 for pairs).  All pairs of a word must be there, unless it is common."""
        before, word, n, n_word = out_of_buckets(rows)
        first, n_before, which = totals(before, n)
        common = place_in(before[first], self.words)
        n_before = np.where(common < 0, n_before, self._before()[common])
        after, alone = self.shares(before, word, n, n_word, n_before[which])
        local = [np.bincount(which, x, len(first)) for x in (after, alone)]
        with np.errstate(invalid="ignore", divide="ignore"):  # sums of common words are not complete here
            weight = np.where(common < 0, np.log10((1 - local[0]) / (1 - local[1])), self.weight[common])
        own = common < 0
        value = np.log10(discounted(n_before[own], self.one) / self.whole) - self.unknown + weight[own]
        return (np.concatenate((word_key(before[first][own]), pair_key(before, word))), np.concatenate((value, np.log10(after) - np.log10(alone) - weight[which])),
                np.concatenate((n_before[own], np.zeros(len(n), np.int64))))

    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``entries`` of the common words and pairs, sorted by key."""
        keys, value, n = self.entries(self.pairs.where(F.col("bucket") == COMMON_PAIRS).toPandas())
        alone = np.where(self.n > 0, np.log10(np.maximum(discounted(self.n, self.one), 1e-300) / self.whole) - self.unknown, 0.0)
        keys, value, n = np.concatenate((keys, word_key(self.words))), np.concatenate((value, alone + self.weight)), np.concatenate((n, self.n))
        order = np.argsort(keys)
        return keys[order], value[order], n[order]


def learn(texts: DataFrame, buckets: int, common: int, rows: int = SAMPLE) -> Model:
    """Count the pairs of ``texts`` (about ``rows``) in ``buckets`` and store them; what occurs ``common`` times is common."""
    layout = Layout(buckets, crowded_words(texts, rows))
    return Model(saved(count_pairs(texts, layout, common), "katz-model"), layout)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """For each row ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (words alone, half a count added to each) and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast
    layout, unknown, base = model.layout, model.unknown, float(np.log10(0.5 / (model.tokens + 0.5 * (model.types + 1))))
    frequent, numbers = shared(model.common()), shared(model)

    def sums(value: np.ndarray, n: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text: values, what the counts add to the base, and known tokens."""
        each = (value, np.log10(2 * n + 1), n > 0)
        return np.column_stack([np.diff(np.concatenate(([0.0], np.cumsum(x, dtype=float)))[bounds]) for x in each])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row with the ids and common entries of a portion of texts, and one for each bucket with the keys that it has to look up."""
        known, values, counts = frequent.value
        for k, batch in enumerate(b.iloc[rows] for b in batches for rows in portions(b["text"], PORTION)):
            ids, bounds = sequences(batch["text"])
            before = np.concatenate((ids[:1], ids[:-1]))
            pair = pair_key(before, ids)
            keys = np.column_stack((word_key(ids), pair)).ravel()
            real = np.ones(len(keys), bool)
            real[2 * bounds[:-1] + 1] = False  # nothing comes before a start mark
            at = place_in(keys, known)
            hit = (at >= 0) & real
            done = sums(np.where(hit, values[at], 0.0), np.where(hit, counts[at], 0), 2 * bounds)
            i = np.flatnonzero(real & ~hit)
            doc, lead = np.repeat(np.arange(len(batch)), 2 * np.diff(bounds))[i], np.column_stack((ids, before)).ravel()[i]
            bucket = layout.bucket(lead, keys[i])
            order = np.argsort(bucket, kind="stable")
            doc, bucket, ask = doc[order], bucket[order], keys[i][order]
            source = (TaskContext.get().partitionId() << 32) + k
            out = [(source, source % layout.buckets, batch["doc_id"].to_numpy(np.int64).tobytes(), batch["named"].to_numpy(bool).tobytes(), packed(np.diff(bounds) - 1), packed(np.arange(len(batch))), b"", b"", done.T.tobytes())]
            edge = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else [0]
            for a, b in zip(edge[:-1], edge[1:]):
                first = np.flatnonzero(np.diff(doc[a:b], prepend=-1))
                out.append((source, bucket[a], b"", b"", b"", packed(doc[a:b][first]), packed(np.diff(first, append=b - a)), packed(ask[a:b] & _ID), b""))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in dealt.split(", ")])

    def look_up(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Replace the keys of each row by their sums per text."""
        keys, values, counts = numbers.value.entries(rows)
        low = keys & _ID
        order = np.argsort(low)
        low, values, counts = low[order], np.append(values[order], 0.0), np.append(counts[order], 0)
        for i, row in enumerate(texts.itertuples(index=False)):
            if row.keys:
                at = place_in(unpacked([row.keys]), low)
                texts.at[i, "sums"] = sums(values[at], counts[at], np.concatenate(([0], np.cumsum(unpacked([row.sizes]).astype(np.int64))))).T.tobytes()
        return texts[["source", "ids", "named", "tokens", "docs", "sums"]]

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """All sums of one portion of texts."""
        head = rows[rows["ids"].str.len() > 0].iloc[0]
        total = np.zeros((len(head["ids"]) // 8, 3))
        for docs, more in zip(rows["docs"], rows["sums"]):
            total[unpacked([docs]).astype(np.int64)] += np.frombuffer(more).reshape(3, -1).T
        ids = pd.array(np.frombuffer(head["ids"], np.int64), "Int64")
        ids[~np.frombuffer(head["named"], bool)] = pd.NA
        n = unpacked([head["tokens"]]).astype(np.int64)
        return pd.DataFrame({"doc_id": ids, "n_tokens": n, "n_known": total[:, 2].astype(np.int64), "base_score": total[:, 1] + n * base, "score": total[:, 0] + n * unknown})

    dealt = "source long, bucket int, ids binary, named binary, tokens binary, docs binary, sizes binary, keys binary, sums binary"
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    found = (texts.mapInPandas(deal, dealt).groupBy("bucket").cogroup(model.pairs.where(F.col("bucket") >= 0).drop("stats").groupBy("bucket"))
             .applyInPandas(look_up, "source long, ids binary, named binary, tokens binary, docs binary, sums binary"))
    return found.groupBy("source").applyInPandas(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document by a model learned from those that ``training`` picks."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    model = learn(docs.where(training).select("text"), -(-size // BUCKET_BYTES) or 1, -(-size // COMMON_BYTES) or 1, rows)
    return score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth is held out from the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return (score_documents(read_table(spark, folder, "documents"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
