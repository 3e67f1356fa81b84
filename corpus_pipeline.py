"""A training corpus from raw documents: languages, near copies, repeated passages, packed sequences.

Every stage takes ``(spark, docs, folder)`` and works on all that the one before
kept. All but the last return the columns they were given. Between stages the
documents are written as Parquet in the shared work folder, so a lost executor
costs no more than its part of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import languages, near_duplicates, packing, substrings
from linework.llm.queries import BYTE_TOKENIZER, held_out
from linework.llm.tokens import tokenizer_file
from linework.session import fresh_dir


#: A document has a language if at least this part of its words is expected to be in it.
ONE_LANGUAGE = 1 / 3


def _own_names(docs: DataFrame) -> DataFrame:
    """The documents with numbers for the names of columns that no stage reads, so that none can clash with a stage's own."""
    return docs.toDF(*(c if c in ("doc_id", "text", "lang", "n_chars") else f"_{i}" for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those without a letter, and those of many languages, none of which has
    ``ONE_LANGUAGE`` of the words."""
    model = languages.learn_languages(docs.where(~held_out("doc_id")))
    if model is None:  # no document names its language
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= ONE_LANGUAGE)
    labelled = languages.label_languages(_own_names(docs), model).where(known)
    return labelled.drop("lang_pred", "score").toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, of smallest id, of each group of near copies. Rows without an id all stay."""
    copies = near_duplicates.surplus_copies(docs).withColumnRenamed("text_key", "_key")
    keyed = _own_names(docs).withColumn("_key", F.xxhash64(F.col("text").cast("string")))
    left = keyed.join(copies, ["doc_id", "_key"], "left_anti")
    repeated = copies.where("kept")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, ["doc_id", "_key"], "left_semi").dropDuplicates(["doc_id", "_key"]))
    return left.select(*_own_names(docs).columns).toDF(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; a document with nothing else keeps an empty text."""
    changed = substrings.remove_repeats(docs).where(F.col("kept").isNotNull())
    changed = changed.select("doc_id", F.col("text_key").alias("_key"), F.col("kept").alias("_kept")).dropDuplicates(["doc_id", "_key"])
    joined = _own_names(docs).withColumn("_key", F.xxhash64("text")).join(changed, ["doc_id", "_key"], "left")
    text = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in docs.columns:
        length = F.length("_kept").cast(docs.schema["n_chars"].dataType)
        text["n_chars"] = F.when(F.col("_kept").isNotNull(), length).otherwise(F.col("n_chars"))
    return joined.withColumns(text).select(*_own_names(docs).columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
