"""Reports that run each corpus operation over a folder's whole tables.

Each takes ``(spark, folder)``. The operations return texts, files or pieces; the reports keep
ids and digests of them, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.llm import byte_pairs, chat, collocations, language, line_dedup, mixing, neighbours, ngram_join, \
    packing, sharding, vector_dedup, warc
from quarrylake.llm.storage import corpus_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def word_tokenizer() -> str:
    """File of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: its size, digest and kind of record."""
    archives = warc.archive_folder(spark)
    index = warc.write_archives(corpus_table(spark, folder, "pages"), archives)
    return warc.read_archives(index, archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines an earlier one holds too, and a digest of the rest."""
    docs = line_dedup.deduplicate_lines(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources takes, and its source's target."""
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("n_taken").alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed sequences."""
    pieces = packing.pack_documents(corpus_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, how many near-duplicates of its label it has, and whether it stays."""
    found = vector_dedup.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))
    return found.select(F.col("doc").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("doc") == F.col("component")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its component of texts that share nine tenths of their three-word shingles."""
    found = ngram_join.near_duplicates(corpus_table(spark, folder, "documents"), words=3, percent=90)
    return found.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle into 16 shards."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                            "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that isn't the beginning of a longer one."""
    return chat.longest_conversations(corpus_table(spark, folder, "conversations"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no language is learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of documents that aren't held out."""
    docs = corpus_table(spark, folder, "documents")
    known = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language.identify_language(F.col("text"), known).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to each one whose id is a multiple of 50."""
    rows = corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and a digest of its byte-level tokens, and a digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    docs = byte_pairs.encode_documents(corpus_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that belong together most, per language."""
    return collocations.mine_phrases(corpus_table(spark, folder, "documents"))
