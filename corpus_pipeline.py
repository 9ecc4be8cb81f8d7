"""Turn raw documents into token ids for training: filter, remove near duplicates and benchmark
passages, encode.

Each stage takes the session, the documents that its predecessor kept, and the folder of tables with
``labels`` and ``benchmark``.  All but the last return the columns of the documents unchanged, so
stages can be left out or run on their own; no stage changes a text.  Documents may lack an id or a text.
Without labels no document is rejected for what it says, and without a benchmark nothing leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, decontamination, jaccard, quality, toxicity
from cartwheel.llm.graph import saved
from cartwheel.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score("text", "n_chars", model) >= quality.GOOD)


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    lexicon = toxicity.fit(docs, read_table(spark, folder, "labels"))
    if lexicon.curve[1] == 0:  # the labels tell no texts apart
        return docs
    return docs.where(toxicity.toxicity("text", lexicon)["score"] < 0.5)


def identified(docs: DataFrame) -> DataFrame:
    """Each document whole in ``row``, whatever its columns are called, and its id, or one made from its text, in ``doc_id``."""
    return docs.select(jaccard.document_id().alias("doc_id"), F.struct("*").alias("row"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates.  Documents without an id
    take part under one made from their text.  Of rows that repeat an id, the one with the longest text stays."""
    rows = identified(docs)
    kept = jaccard.near_documents(rows.select("doc_id", "row.text")).where("doc_id = component_id").select("doc_id")
    fullest = F.max(F.struct(F.length("row.text").alias("length"), "row")).alias("m")
    return rows.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(fullest).select("m.row.*")


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Documents without an id are searched like all others.
    Items of fewer than five words are no reason to drop a text: clean ones hold them by chance."""
    rows = identified(docs)
    leaks = decontamination.benchmark_matches(rows.select("doc_id", "row.text"), read_table(spark, folder, "benchmark").where(
        F.size(decontamination.text_words("text")) >= decontamination.WIDTH)).select("doc_id")
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
