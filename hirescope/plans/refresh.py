"""Bringing the published star schema up to date with new raw batches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.plans.ingest import merged_parts
from hirescope.plans.publish import warehouse_table
from hirescope.plans.warehouse import Warehouse
from hirescope.sources.releases import Table

STAR_KEYS = {
    "dim_company": "company_key", "dim_location": "location_key", "dim_skill": "skill_key",
    "dim_salary": "salary_key", "fact_jobs": "job_key"}


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: rows before and after, and how many keys are new, gone, or have other values."""
    values = [c for c in before.columns if c != key]
    sides = [df.select(key, F.struct(F.lit(True).alias("held"), *values).alias(side)) for df, side in ((before, "old"), (after, "new"))]
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return sides[0].join(sides[1], key, "full_outer").agg(
        F.count_if(old).alias("rows_before"), F.count_if(~old).alias("inserted"),
        F.count_if(old & new & (F.col("old") != F.col("new"))).alias("updated"),
        F.count_if(~new).alias("deleted"), F.count_if(new).alias("rows_after"))


def refresh_star(staging: Table, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge clean batches into staging and renew the star schema released with it; return each table's changes.

    Tables that were never published are first published as staging stands.
    Staging and the five tables then change in one release, so readers never
    see new ones beside old ones, and a run that fails on the way leaves all
    old ones in place.
    """
    spark, releases = staging.releases.spark, staging.releases
    earlier = Warehouse(spark, staging.read(), as_of)
    tables = {name: warehouse_table(earlier, releases, name) for name in STAR_KEYS}
    missing = [name for name, table in tables.items() if not table.parts()]
    if missing:
        earlier.materialize_jobs()
        releases.publish({name: tables[name].write(earlier.relation(name)) for name in missing})

    merged = merged_parts(staging, clean)
    later = Warehouse(spark, staging.open(merged), as_of)
    later.materialize_jobs()
    before = {name: table.read() for name, table in tables.items()}
    written = {name: table.write(later.relation(name)) for name, table in tables.items()}
    releases.publish({staging.name: merged, **written})
    return reduce(DataFrame.unionByName, (
        changes(before[name], tables[name].open(written[name]), key).select(F.lit(name).alias("table_name"), "rows_before", "inserted", "updated", "deleted", "rows_after")
        for name, key in STAR_KEYS.items()))
