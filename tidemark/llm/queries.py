"""Ready-made jobs over a folder of text tables, each with production settings."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language_id,
    license_scan,
    mixing,
    near_vectors,
    packing,
    pseudonyms,
    shingle_join,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from tidemark.llm.tables import read_table

WINDOW = 2048


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 2048 tokens, one row per piece, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), word_tokenizer(), WINDOW)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window of 2048 tokens."""
    counted = token_counts.count_prefix_tokens(read_table(spark, root, "documents"), word_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > WINDOW).alias("over_limit"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least 0.85 between their runs of four words."""
    return shingle_join.link_documents(read_table(spark, root, "documents"), words=4, similarity=Fraction(85, 100))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the highest scores for every twentieth vector."""
    return vector_search.search_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with one label that cosines of at least 0.98 connect; the first of each is kept."""
    return near_vectors.link_vectors(read_table(spark, root, "embeddings"), similarity=0.98)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, of which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from confirmed cases outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out())
    model = toxicity.learn(docs, labels.where("toxic = 1"), toxicity.toxic_share(labels), ~held_out())
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from labelled ones outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    models = language_id.learn_languages(docs.where(~held_out()))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data exchanged; `spark.tidemark.pseudonymKey` sets the secret key."""
    docs = read_table(spark, root, "documents")
    return pseudonyms.pseudonymize(docs.select("doc_id", "text"), pseudonyms.session_key(spark))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements of each document, with the places of three general phrases counted apart."""
    scanned = license_scan.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    phrases = F.filter("detections", lambda d: d["kind"] == "phrase")
    standing = F.filter("detections", lambda d: (d["kind"] == "phrase") | ~d["suppressed"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(phrases, lambda d: d["start"])
    sure = F.transform(F.filter("detections", lambda d: ~d["suppressed"]), lambda d: d["confidence"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(standing).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in each document."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), byte_tokenizer(), piece_tokenizer())
    return aligned.drop("links")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along their 16 directions of largest variance, each scaled to variance 1."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"), components=16)
