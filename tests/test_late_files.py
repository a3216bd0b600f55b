"""Snapshot files that arrive after their day was ingested."""

import datetime as dt

from pyspark.sql import functions as F

from hirescope.plans import ingest
from hirescope.session import new_run_folder
from hirescope.sources.tables import read_table
from hirescope.streaming.incremental import incremental_ingest

AS_OF = dt.datetime(2027, 2, 1)


def test_file_that_joins_an_applied_day_is_merged_in_day_order(spark, sf0001):
    run = new_run_folder(spark, "late_file")
    raw = read_table(spark, sf0001, "raw_postings")
    one, two = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    # The second day lists the first day's postings again, with another pay text.
    raw = raw.where(F.col("snapshot_date") == one)
    later = raw.withColumns({"snapshot_date": F.lit(two), "salary": F.lit("1-2")}).where(F.crc32("job_title") % 3 != 0)
    late = F.crc32("job_title") % 2 == 0
    table = ingest.staging_table(spark, f"{run}/staging")
    for part in (raw.where(~late).unionByName(later), raw.where(late)):
        part.coalesce(1).write.mode("append").partitionBy("snapshot_date").json(f"{run}/raw")
        rows = incremental_ingest(spark, f"{run}/raw", table, f"{run}/_stream", AS_OF)
    merged = ingest.upsert(ingest.staging_table(spark, f"{run}/merged"), ingest.clean_batches(raw.unionByName(later), AS_OF))
    keys = "job_hash", "title", "salary_raw", "posted_date"
    assert sorted(rows.select(*keys).collect(), key=str) == sorted(merged.select(*keys).collect(), key=str)
