"""The nightly end-to-end run.

Stages, stopping at the first failure: raw snapshot, clean, clean snapshot,
merge, warehouse, quality report. Each stage reads what the previous stage
wrote. The merged staging table and the warehouse built from it become current
in one release, so a run that fails before leaves all previous tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.plans.ingest import clean_batches, merged_parts, save_clean_snapshot
from hirescope.plans.publish import check_published, publish_warehouse
from hirescope.plans.warehouse import Warehouse
from hirescope.sources.releases import Table
from hirescope.sources.snapshots import read_snapshot, write_snapshot

STAGES = ("raw", "clean", "loaded", "staging", "fact", "failed_checks")


def nightly_run(spark: SparkSession, raw: DataFrame, table: Table, run_folder: str,
                as_of: dt.datetime) -> DataFrame:
    """Run every stage over ``raw`` batches into ``table``; one row per stage with its count."""
    write_snapshot(raw, f"{run_folder}/raw")
    raw_saved = read_snapshot(spark, f"{run_folder}/raw", schemas.RAW_POSTING)
    clean = save_clean_snapshot(spark, clean_batches(raw_saved, as_of), f"{run_folder}/processed")
    merged = merged_parts(table, clean)
    staging = table.open(merged)
    wh = Warehouse(spark, staging, as_of)
    counts = publish_warehouse(wh, table.releases, {table.name: merged})
    report = check_published(wh, table.releases, f"{run_folder}/quality_report")
    clean_rows = clean.count()
    fact_rows = counts.filter(F.col("table_name") == "fact_jobs").first()["row_count"]
    values = {
        "raw": raw_saved.count(),
        "clean": clean_rows,
        "loaded": clean_rows,
        "staging": staging.count(),
        "fact": fact_rows,
        "failed_checks": report.filter(F.col("failures") > 0).count(),
    }
    return spark.createDataFrame([(s, int(values[s])) for s in STAGES], "stage string, row_count bigint")
