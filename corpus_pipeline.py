"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the stage before it kept, and all but the
last return the columns of `documents` (doc_id, text, lang, source, n_chars).
Stages hand over written tables, so a stage can be repeated by itself.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, pseudonyms, shingle_join, toxicity
from tidemark.llm.queries import word_tokenizer
from tidemark.llm.tables import if_small, one_each, read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, by a classifier fitted on the confirmed cases."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.learn(docs, labels.where("toxic = 1"), toxicity.toxic_share(labels), F.lit(True))
    return toxicity.score_toxicity(docs.select(*COLUMNS), model).where("toxicity < 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more over runs of five words.

    Rows are told apart by a key of their doc_id and text, as a doc_id can be
    missing or stand for several texts.  Only rows that occur more than once are
    shuffled with their texts, unless very many documents are copies.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", F.lit("|"), "text").alias("key"))
    groups = shingle_join.link_documents(keyed.select(F.col("key").alias("doc_id"), "text"), words=5, similarity=Fraction(4, 5))
    counted = groups.groupBy(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("first")).count()
    copies = stored(counted.where("not first or count > 1"), "copies")
    kept = keyed.join(if_small(copies.where("not first")), "key", "left_anti")
    return one_each(kept, "key", copies.where("first").select("key")).select(*COLUMNS)


def exchange_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data exchanged for pseudonyms of the same format."""
    exchanged = pseudonyms.pseudonymize(docs.select(*COLUMNS), pseudonyms.session_key(spark))
    return exchanged.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target shares: documents repeated, left out or, one for each source, cut short."""
    mixed = mixing.repeated_documents(mixing.mix_sources(docs.select(*COLUMNS)))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: pieces of documents in windows of 2048 tokens, with their token ids."""
    return packing.pack_documents(docs, word_tokenizer(), window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", exchange_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
