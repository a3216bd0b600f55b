"""The corpus operators as jobs over a folder's tables, with production parameters.

Each takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import archive, decontamination, fill_in_middle, language, mixing, near_duplicates, neighbours, privacy, quality, selection, tokens, toxicity
from hirescope.session import new_run_folder
from hirescope.sources.tables import read_table

KEY_SETTING, KEY_ENV = "hirescope.surrogateKey", "HIRESCOPE_SURROGATE_KEY"

#: Values that are not named weigh 1.
MIX_WEIGHTS = {"domain": {"prose": 9.0, "tables": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def _fold(folds: int) -> Column:
    """A document's fold, by which labels are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret from which surrogates are derived: the session setting
    ``hirescope.surrogateKey``, else HIRESCOPE_SURROGATE_KEY, else a new random one."""
    named = spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_ENV)
    return named.encode() if named else secrets.token_bytes(32)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once and whole."""
    return tokens.count_by_section(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labelled.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.judge(decontamination.find_passages(docs, read_table(spark, folder, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and how often each, that make up half the corpus's tokens at the target weights."""
    return mix_sources(read_table(spark, folder, "documents"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Mix by layout, then language, then source."""
    levels = {
        "domain": F.when(F.contains(F.col("text"), F.lit(" | ")), "tables").otherwise("prose"),  # how a document is laid out
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    return mixing.mix(docs, levels, MIX_WEIGHTS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records read back."""
    place = new_run_folder(spark, "archive")
    archive.write(read_table(spark, folder, "pages"), place)
    return archive.read(spark, place).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labelled.where(_fold(3) != 1)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets, and how many each has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return privacy.replace_entities(docs, surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, by pairs of words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=2, percent=80)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and reordered, with digests of the result and of the text restored from it."""
    done = fill_in_middle.reorder(read_table(spark, folder, "documents").select("doc_id", "text"), seed=7)
    digest = lambda text: F.sha2(text, 256)
    return done.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("reordered")).alias("output_sha256"),
        digest(fill_in_middle.restored(F.col("reordered"), F.col("form"))).alias("restored_sha256"))


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules and read like those labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    judged = selection.judge(read_table(spark, folder, "documents"), good)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
