"""Pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps; the last
returns pieces of packed sequences. :func:`run` writes every stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.llm import language, line_dedup, mixing, ngram_join, packing
from quarrylake.llm.queries import word_tokenizer
from quarrylake.llm.storage import corpus_table, stored

#: Lead of the best language under which a text counts as being in none.
LEAST_LEAD = 0.001


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    known = language.learn_languages(docs)
    found = docs.withColumn("found", language.identify_language(F.col("text"), known))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LEAD)) \
        .select(*docs.columns)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without any text go."""
    kept = line_dedup.deduplicate_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each component of near-duplicates."""
    found = ngram_join.near_duplicates(docs)
    return docs.join(found.where("doc = component").select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their source takes them, the last time perhaps in part."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    pieces = mixing.mix_sources(sized).where("n_taken > 0")
    text = F.when(F.col("n_taken") == F.col("size"), F.col("text")) \
        .otherwise(mixing.first_words(F.col("text"), F.col("n_taken")))
    return pieces.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")) \
        .repartitionByRange("slot").sortWithinPartitions("slot").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("lines", first_lines),
    ("near-duplicates", distinct_texts),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a folder's documents, each written and read again by the next."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
