"""Ingest plans: pages to raw snapshots, raw batches to the staging table.

Every plan writes what it produces (snapshots, new parts of the staging table),
so a later stage reads materialised files rather than recomputing the lineage of
an earlier one, and a failure leaves the previous release current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.operators.cleaning import transform_postings
from hirescope.operators.components import checkpointed
from hirescope.operators.merge import latest_per_hash, merge_latest, rekey_staging, touched_days
from hirescope.sources import pages as page_source
from hirescope.sources.releases import Releases, Table
from hirescope.sources.snapshots import DAY_COLUMN, read_snapshot, write_snapshot

EXTRACTED = T.StructType(schemas.CARD.fields + [T.StructField(DAY_COLUMN, T.DateType(), True)])
CLEAN_SNAPSHOT = T.StructType(schemas.CLEAN_POSTING.fields
                              + [T.StructField(DAY_COLUMN, T.DateType(), True)])


def staging_table(spark: SparkSession, folder: str, initial: DataFrame | None = None) -> Table:
    """The staging table of the releases in ``folder``, by the week of posting, starting from ``initial`` if it was never released."""
    week = F.date_trunc("week", "posted_date").cast("date")
    return Table(Releases(spark, folder), "staging_jobs", schemas.STAGING, week, initial)


def clean_batches(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean postings of raw daily batches, keeping each row's snapshot day."""
    return transform_postings(raw, as_of.date().isoformat(), keep=(DAY_COLUMN,))


def merged_parts(table: Table, clean: DataFrame) -> dict[str, str]:
    """Merge clean daily batches, in day order, and write the result without making it current; return all parts of the table.

    Only the weeks of posting that the batches touch are read and written; others keep their files.
    """
    parts = table.parts()
    latest = latest_per_hash(clean, DAY_COLUMN)
    if not parts:
        # Read once, and already divided by the key of the merge, so it is not stored in between.
        return table.write(merge_latest(table.read(), latest))
    latest = latest.transform(checkpointed)
    weeks = [week for (week,) in touched_days(table.open(parts), latest).select(table.part()).distinct().collect()]
    touched = table.open({week: parts[week] for week in weeks if week in parts})
    return parts | table.write(merge_latest(touched, latest))


def upsert(table: Table, clean: DataFrame, epoch: int | None = None, days=()) -> DataFrame:
    """Merge clean daily batches into the table and release it; ``epoch`` and ``days`` are recorded with the release."""
    parts = merged_parts(table, clean)
    table.releases.publish({table.name: parts}, epoch, days)
    return table.open(parts)


def extract_postings(spark: SparkSession, pages: DataFrame, raw_snapshot_path: str) -> DataFrame:
    """Cards of all pages saved as the raw snapshot of their fetch day, read back."""
    write_snapshot(page_source.extracted_batch(pages), raw_snapshot_path)
    return read_snapshot(spark, raw_snapshot_path, EXTRACTED)


def save_clean_snapshot(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Save clean postings of a raw snapshot that was read back; its files hold one day each, so no day is gathered anew."""
    write_snapshot(clean, path, gather=False)
    return read_snapshot(spark, path, CLEAN_SNAPSHOT)


def ingest_pages(spark: SparkSession, pages: DataFrame, table: Table, run_folder: str,
                 as_of: dt.datetime) -> DataFrame:
    """Extract, snapshot, clean, snapshot and upsert stored pages; return the new staging."""
    raw = extract_postings(spark, pages, f"{run_folder}/raw")
    raw_cols = raw.select(*schemas.RAW_POSTING.names)
    clean = save_clean_snapshot(spark, clean_batches(raw_cols, as_of), f"{run_folder}/processed")
    return upsert(table, clean)


def rebuild_staging(spark: SparkSession, raw_snapshots: DataFrame, table: Table,
                    as_of: dt.datetime) -> DataFrame:
    """Replay every raw snapshot in day order into ``table`` (normally empty)."""
    return upsert(table, clean_batches(raw_snapshots, as_of))


def rehash_staging(table: Table) -> DataFrame:
    """Move the staging table to today's content keys."""
    return table.replace(rekey_staging(table.read()))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty parquet table at ``path`` unless one exists; True if created."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).limit(0).collect()
        return False
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        return True


def ensure_tables(spark: SparkSession, location: str, suffix: str = "") -> DataFrame:
    """Create the staging and seed tables at ``location`` when absent; return staging.

    Existing tables are never touched. ``suffix`` is appended to table names
    (for example '.parquet').
    """
    for name, schema in (("staging_jobs", schemas.STAGING), ("skill_seed", schemas.SKILL_SEED),
                         ("company_seed", schemas.COMPANY_SEED)):
        ensure_table(spark, f"{location}/{name}{suffix}", schema)
    return spark.read.schema(schemas.STAGING).parquet(f"{location}/staging_jobs{suffix}")


def append_new_seed_rows(spark: SparkSession, seed_path: str, candidates: DataFrame,
                         key: str) -> DataFrame:
    """Append candidate rows whose key is new to the seed table; existing rows win."""
    from hirescope.operators.merge import seed_if_absent

    target = spark.read.parquet(seed_path)
    new_rows = seed_if_absent(target, candidates.select(*target.columns), key)
    new_rows.write.mode("append").parquet(seed_path)
    return spark.read.parquet(seed_path)
