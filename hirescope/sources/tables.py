"""Reading the input tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas

EXPLICIT_SCHEMAS = {
    "raw_postings": schemas.RAW_POSTING,
    "staging_jobs": schemas.STAGING,
    "skill_seed": schemas.SKILL_SEED,
    "company_seed": schemas.COMPANY_SEED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the explicit schema when one is known."""
    reader = spark.read
    schema = EXPLICIT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
