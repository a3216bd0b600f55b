"""Cases that once went wrong, with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.quality import check_unique
from hirescope.plans import ingest
from hirescope.session import new_run_folder
from hirescope.sources.tables import read_table
from hirescope.streaming.incremental import incremental_ingest

AS_OF = dt.datetime(2027, 2, 1)


def test_days_in_several_files_are_ingested_whole(spark, sf0001):
    run = new_run_folder(spark, "several_files")
    raw = read_table(spark, sf0001, "raw_postings")
    days = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").limit(3).collect()]
    raw = raw.where(F.col("snapshot_date").isin(days))
    raw.repartition(3).write.partitionBy("snapshot_date").json(f"{run}/raw")
    streamed = ingest.staging_table(spark, f"{run}/streamed")
    for _ in range(2):  # a second run finds nothing new
        rows = incremental_ingest(spark, f"{run}/raw", streamed, f"{run}/_stream", AS_OF, max_files_per_trigger=1)
    merged = ingest.upsert(ingest.staging_table(spark, f"{run}/merged"), ingest.clean_batches(raw, AS_OF))
    keys = "job_hash", "title", "posted_date"
    assert merged.count() > 0
    assert sorted(rows.select(*keys).collect(), key=str) == sorted(merged.select(*keys).collect(), key=str)


def test_repeated_keys_are_reported(spark):
    table = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "company_key string")
    found = check_unique({"dim_company": table}, (("dim_company", "company_key"),)).collect()
    assert [tuple(row) for row in found] == [("dim_company", "company_key", "a", 3)]
