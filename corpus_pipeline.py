"""From raw documents to a training mixture, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import decontamination, language, near_duplicates, privacy, queries
from hirescope.session import new_run_folder
from hirescope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    return language.keep_identified(docs, language.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.clean(docs, read_table(spark, sf_dir, "benchmark"))


def no_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return privacy.replace_entities(docs, queries.surrogate_key(spark)).select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights: their own columns with ``domain``, ``tokens`` and ``copies``, how often each is used."""
    added = ["domain", "tokens", "copies"]
    chosen = queries.mix_sources(docs).select(F.col("doc_id").alias("chosen_id"), *added).dropDuplicates(["chosen_id"])
    joined = docs.drop(*added).alias("docs").join(chosen.alias("chosen"), F.col("docs.doc_id").eqNullSafe(F.col("chosen.chosen_id")))
    return joined.select("docs.*", *(f"chosen.{name}" for name in added))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("no_benchmarks", no_benchmarks),
    ("no_private_data", no_private_data),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
