"""Prepares a text corpus for training: keep known languages, cut repeated passages, drop copies and leaked
benchmark questions, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before has kept, and the folder of tables; all but the last return
documents with their own columns.  ``run`` writes each step's result to a fresh
folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language
from ledgerlens.llm.decontaminate import find_contaminated
from ledgerlens.llm.jobs import tokenizer_ranks
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.session import fresh_folder, limit_python_batches
from ledgerlens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose language can be told, mixed ones too; null texts and those without a word go."""
    limit_python_batches(spark)
    field = language.train(docs)
    found = docs.withColumn("_found", language.identify(field)("text"))
    return found.where(F.col("_found.lang") != language.UNDETERMINED).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without later copies of passages; documents that held nothing else go."""
    cut = remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where((F.trim("text") != "") | (F.col("n_removed") == 0)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    limit_python_batches(spark)
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    found = find_contaminated(docs, spark.read.parquet(table_path(location, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    limit_python_batches(spark)
    coded = docs.select("doc_id", "text", byte_bpe.round_trip(tokenizer_ranks())("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("exact"),
    )


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``location``."""
    docs = spark.read.parquet(table_path(location, "documents"))
    for name, stage in STAGES:
        path = fresh_folder(spark, "pipeline", name.replace(" ", "_"))
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
