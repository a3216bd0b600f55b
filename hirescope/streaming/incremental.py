"""Incremental ingest of daily raw snapshots with Structured Streaming.

The snapshot folder is read as a file stream with the explicit raw schema; the
stream's checkpoint records which files were processed, so a restarted run
picks up exactly the files not yet seen. A day can be stored in several files
that arrive apart, and can be written again later. So every day with a new file
is read whole and merged, followed by the days after it that were merged
before, which thereby still win. Merging a day again changes nothing by itself.

The merged days and the micro-batch's number are stored with the release that
the batch made. A batch that is replayed, after a stop between the release and
the stream's own commit, is known by its number and skipped. No watermark is
used: late rows are kept, as the merge absorbs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.plans.ingest import clean_batches, upsert
from hirescope.sources.releases import Table
from hirescope.sources.snapshots import DAY_COLUMN, read_snapshot


def incremental_ingest(spark: SparkSession, snapshot_path: str, table: Table,
                       checkpoint_path: str, as_of: dt.datetime,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every snapshot file not yet seen, then stop; return the staging table."""
    reader = spark.readStream.schema(schemas.RAW_POSTING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.json(snapshot_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.releases.latest()
        if last is not None and last.epoch is not None and batch_id <= last.epoch:
            return
        arrived = {day for (day,) in batch.select(DAY_COLUMN).dropna().distinct().collect()}
        if arrived:
            days = arrived | {day for day in (last.days if last else ()) if day > min(arrived)}
            whole = read_snapshot(spark, snapshot_path, schemas.RAW_POSTING).where(F.col(DAY_COLUMN).isin(list(days)))
            upsert(table, clean_batches(whole, as_of), batch_id, days)

    query = (stream.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read()
