"""The training-data operators applied to whole tables of a folder.

Every function takes ``(spark, folder)``, reads ``<table>.parquet`` there and
returns one row for each document, page or vector that the operator decides on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import block_labels, bpe, divergence, languages, mixing, near_duplicates, neighbours, packing, sharding, substrings, token_files, vector_duplicates
from linework.llm.tokens import tokenizer_file
from linework.session import fresh_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and report each document as read back."""
    out = fresh_dir(spark, "token-files")
    token_files.write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out, tokenizer_file(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(BYTE_TOKENIZER))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents by byte-pair merges and report digests of both."""
    return bpe.encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(WORD_TOKENIZER))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has and report what stays of each document."""
    left = substrings.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.coalesce(F.sha2("kept", 256), F.col("text_sha256"))
    return left.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies among all documents and mark the one of each group that stays."""
    return near_duplicates.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one among all."""
    return neighbours.nearest_by_curves(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's near copies among all and group them."""
    return vector_duplicates.vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))


def held_out(doc_id: str) -> F.Column:
    """Whether a document belongs to the fifth that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the languages of four fifths of the documents and predict that of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = languages.learn_languages(docs.where(~held_out("doc_id")))
    labelled = languages.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of all web pages."""
    texts = block_labels.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source weights of 5, 2 and 1 in turn and report the words taken from each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    mix = mixing.mix_sources(docs.select("doc_id", "source", words.alias("size")))
    taken = F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), F.col("size"))), F.lit(0)).alias("taken")
    facts = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    shards = F.sort_array(F.collect_list("shard")).alias("shards")
    return mix.groupBy("row").agg(*facts, taken, shards).drop("row")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the vocabulary of each source with the others of its language, over all documents."""
    return divergence.source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
