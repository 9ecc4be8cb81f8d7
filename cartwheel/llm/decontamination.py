"""Benchmark passages in documents, by fingerprints of item-sized windows.

1. A window can only match an item if most of its five-word shingles are intact, in few runs.  So it
   is enough to look up every n-th shingle of a document among all shingles of the benchmark, with n
   the run that the shortest item must leave intact; a hit names the item and fixes a window of its length.
2. Each window and item gets a 64-bit SimHash.  A window is compared only with the items that its hits
   name, first by the number of differing bits.
3. The pairs within the radius are compared by their shingles, weighted by how often each occurs;
   those of similarity 0.8 or more are reported, the best window for each document and item.

An item of fewer than five words is found where all its words follow each other unchanged.

Words are runs of letters and digits in lower case, so layout and punctuation don't matter.  Null and
empty texts match nothing, and rows without a ``doc_id`` are not searched.  Repeated items are all
reported, rows that repeat a ``doc_id`` count as one document.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import saved
from cartwheel.tables import read_table

WIDTH, SIMILARITY = 5, 0.8
#: Differing bits of 64 up to which fingerprints are compared exactly: similarity 0.8 gives ten on average, with a deviation of three,
#: so about one pair in a billion at the threshold is missed.
RADIUS = 28


def text_words(text: Column | str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for the row, not again for every element that ``use`` visits."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(F.slice(words, at, WIDTH))


def shingles(words: Column, step: int = 1) -> Column:
    """Position (from 1) and hash of every ``step``-th shingle."""
    last = lambda w: F.size(w) - (WIDTH - 1)
    return once(words, lambda w: F.when(last(w) > 0, F.transform(F.sequence(F.lit(1), last(w), F.lit(step)), lambda i: F.struct(i.alias("at"), shingle(w, i).alias("hash")))))


def simhash(hashes: Column) -> Column:
    """64 majority votes, one for each bit of the hashes."""
    vote = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(F.getbit(h, bit) == 1, 1).otherwise(-1))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda sum_, bit: sum_.bitwiseOR(F.when(vote(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))


def similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger occurrence counts."""
    count = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def short_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where the words of items shorter than a shingle follow each other in a document."""
    lengths = [row[0] for row in items.select("n_words").distinct().collect()]  # at most four numbers
    if not lengths:
        return texts.sparkSession.createDataFrame([], "doc_id long, item long, similarity double, first_word int, n_words int")
    run = lambda w, n: F.transform(w, lambda _, i: F.struct((i + 1).alias("first_word"), F.array_join(F.slice(w, i + 1, n), " ").alias("run")))
    runs = lambda w: F.concat(*[run(w, n) for n in lengths])
    return (texts.select("doc_id", F.explode(once(text_words("text"), runs)).alias("r")).select("doc_id", "r.*")
            .join(items.select("item", "n_words", F.array_join("words", " ").alias("run")), "run")
            .groupBy("doc_id", "item", "n_words").agg(F.min("first_word").alias("first_word"))
            .select("doc_id", "item", F.lit(1.0).alias("similarity"), "first_word", "n_words"))


def long_matches(texts: DataFrame, items: DataFrame, threshold: float, radius: int) -> DataFrame:
    """The best window of each document for each item of at least one shingle."""
    items = saved(items.select("item", "n_words", shingles(F.col("words")).alias("shingles"))
                  .withColumn("hashes", F.col("shingles.hash")).withColumn("fingerprint", simhash(F.col("hashes"))), "benchmark-items")
    # similarity t leaves 2t/(1+t) of n shingles; each change of a word costs four or more
    n, kept = F.size("shingles"), 2 * threshold / (1 + threshold)
    step = items.agg(F.min(F.ceil(n * kept / (1 + F.floor(n * (1 - kept) / (WIDTH - 1)))))).first()[0] or 1
    places = items.select("item", "n_words", F.explode("shingles").alias("s")).select("item", "n_words", F.col("s.hash").alias("hash"), F.col("s.at").alias("item_at"))
    # stored, so that its measured size decides whether the texts must be shuffled to meet it
    hits = saved(texts.select("doc_id", F.explode(shingles(text_words("text"), int(step))).alias("s"))
                 .select("doc_id", F.col("s.at").alias("at"), F.col("s.hash").alias("hash")).join(places, "hash")
                 .select("doc_id", F.greatest(F.col("at") - F.col("item_at") + 1, F.lit(1)).alias("first_word"), "n_words", "item").repartition("doc_id")
                 .groupBy("doc_id", "first_word", "n_words").agg(F.collect_set("item").alias("items"))
                 .groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words", "items")).alias("windows")), "benchmark-hits")
    cut = lambda words: F.transform("windows", lambda w: F.struct(w["first_word"].alias("first_word"), w["items"].alias("items"), F.coalesce(
        shingles(F.slice(words, w["first_word"], w["n_words"]))["hash"], F.array().cast("array<bigint>")).alias("hashes")))
    windows = (texts.join(hits, "doc_id").select("doc_id", F.explode(once(text_words("text"), cut)).alias("w")).select("doc_id", "w.*")
               .withColumn("window_fingerprint", simhash(F.col("hashes"))).withColumnRenamed("hashes", "window_hashes").withColumn("item", F.explode("items")))
    near = (windows.join(items.drop("shingles"), "item").where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("window_fingerprint"))) <= radius)
            .withColumn("similarity", similarity(F.col("window_hashes"), F.col("hashes"))).where(F.col("similarity") >= threshold))
    return (near.groupBy("doc_id", "item").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("m"))
            .select("doc_id", "item", "m.similarity", (-F.col("m.before")).alias("first_word"), "m.n_words"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the window's ``first_word`` and ``n_words`` for
    every document that holds a benchmark item."""
    named = benchmark.select("item_id", text_words("text").alias("words")).where(F.size("words") > 0).withColumn("item", F.xxhash64("words"))
    items = saved(named.groupBy("item").agg(F.first("words").alias("words")).withColumn("n_words", F.size("words")), "benchmark-texts")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    found = long_matches(texts, items.where(F.col("n_words") >= WIDTH), threshold, radius).unionByName(short_matches(texts, items.where(F.col("n_words") < WIDTH)))
    return found.join(named.select("item", "item_id"), "item").select("doc_id", "item_id", "similarity", "first_word", "n_words")


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
