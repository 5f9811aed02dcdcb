"""One job per corpus operator over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language, licenses, toxicity, warc
from ledgerlens.llm.decontaminate import find_contaminated
from ledgerlens.llm.fingerprints import fingerprint_groups
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.neighbours import nearest_neighbours
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.session import fresh_folder, limit_python_batches
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it they hold."""
    return find_contaminated(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document without its later copies of passages that repeat across the corpus."""
    return remove_repeated_passages(_table(spark, location, "documents"))


def tokenizer_ranks() -> dict[bytes, int]:
    """The multilingual byte-level ranks in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    limit_python_batches(spark)
    coded = byte_bpe.round_trip(tokenizer_ranks())("text").alias("coded")
    return _table(spark, location, "documents").select("doc_id", coded).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _part(count: int) -> Column:
    """The fold of a document among ``count``, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, location, "documents")
    field = language.train(docs.where(_part(4) != 2))
    found = docs.select("doc_id", (_part(4) == 2).alias("held_out"), language.identify(field)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document and its offending sentences, learned from four of five folds."""
    docs, labels = _table(spark, location, "documents"), _table(spark, location, "labels")
    model = toxicity.train(docs, labels.where(_part(5) != 0))
    found = docs.select("doc_id", (_part(5) == 0).alias("held_out"), toxicity.toxicity(model)("text").alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending"
    )


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _table(spark, location, "documents")
    scan = licenses.scanner(licenses.word_order(docs, "text", licenses.TEMPLATES))
    found = docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "runs.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("runs.share"), F.lit(0.0))).alias("score"),
    )


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to web archives, read these back and report every record."""
    path = fresh_folder(spark, "archives")
    warc.write_archives(_table(spark, location, "pages"), path)
    records = warc.read_archives(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "problem",
    )
    stored = (
        records.where(F.col("own_bytes") >= warc.REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("own_bytes").alias("stored_bytes"))
    )
    return records.join(stored, "payload_digest", "left").select(
        "page_id",
        F.coalesce("own_bytes", "stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near-duplicates by its pairs of neighbouring words."""
    return near_duplicates(_table(spark, location, "documents"), words=2)


def vector_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats elsewhere in long strings, and the digest of the rest."""
    cut = remove_repeats(_table(spark, location, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and its group of close ones."""
    return fingerprint_groups(_table(spark, location, "documents"))
