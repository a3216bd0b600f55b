"""Snapshots, releases of tables, seeding, streaming ingest and publishing."""

import datetime as dt
import uuid

import pytest

from hirescope import schemas
from hirescope.plans import ingest
from hirescope.plans.publish import catalog, publish_warehouse
from hirescope.session import shared_folder
from hirescope.sources.tables import read_table

AS_OF = dt.datetime(2027, 2, 1)


def fresh(spark, name):
    return f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def bag(df):
    return sorted(tuple("\x00" if v is None else str(v) for v in r) for r in df.collect())


def test_seed_if_absent_keeps_existing_rows(spark, sf0001):
    path = fresh(spark, "seed")
    read_table(spark, sf0001, "skill_seed").write.parquet(path)
    candidates = spark.createDataFrame([("spark", "Data Engineering"), ("newskill", "General")],
                                       schemas.SKILL_SEED)
    out = {r.skill_name: r.skill_category
           for r in ingest.append_new_seed_rows(spark, path, candidates, "skill_name").collect()}
    assert out["spark"] == "Big Data"
    assert out["newskill"] == "General"
    again = ingest.append_new_seed_rows(spark, path, candidates, "skill_name")
    assert again.count() == len(out)


def test_ensure_tables_creates_only_missing(spark, sf0001):
    location = fresh(spark, "ensure")
    staging = read_table(spark, sf0001, "staging_jobs")
    staging.write.parquet(f"{location}/staging_jobs")
    out = ingest.ensure_tables(spark, location)
    assert bag(out) == bag(staging)
    assert spark.read.parquet(f"{location}/skill_seed").count() == 0
    assert bag(ingest.ensure_tables(spark, location)) == bag(staging)
