"""Listing history of postings across the daily raw batches.

A posting key (job_hash) that recurs in later batches is a re-posted or
still-open listing; a change of its salary text between sightings is a pay
revision. The history is one grouped aggregation over the clean batches.
Spark plans the two distinct counts with an expand and a partial
aggregation on (job_hash, value), so repeated sightings of one key collapse
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.merge import latest_per_day


def posting_history(clean: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Per job_hash: first and last batch day, days listed, batches, sightings and pay texts.

    ``clean`` holds clean postings (as from ``transform_postings``) with the
    day of the batch each was saved in. ``days_listed`` counts calendar days
    from the first to the last batch, both included; ``reposted`` is true
    when the key was seen in more than one batch and ``pay_changed`` when it
    carried more than one salary text.
    """
    stats = clean.groupBy("job_hash").agg(
        F.min(day_col).alias("first_seen"),
        F.max(day_col).alias("last_seen"),
        F.count_distinct(F.col(day_col)).alias("batches_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(F.col("salary_raw")).alias("salary_texts"),
    )
    return stats.select(
        "job_hash", "first_seen", "last_seen",
        (F.datediff("last_seen", "first_seen") + 1).cast("int").alias("days_listed"),
        "batches_seen", "sightings", "salary_texts",
        (F.col("batches_seen") > 1).alias("reposted"),
        (F.col("salary_texts") > 1).alias("pay_changed"),
    )


def posting_versions(clean: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Every version of each posting, with the day it started and the day the next one did.

    A batch starts a new version if any value but the scrape time differs from
    the batch before; a posting's absence from a batch changes nothing. The
    latest version has no ``valid_to``. A posting has at most one row per day
    when its versions are put in order, however often its card was repeated.
    """
    daily = latest_per_day(clean, day_col)
    values = [c for c in daily.columns if c not in ("job_hash", day_col)]
    in_order = Window.partitionBy("job_hash").orderBy(day_col)
    now = F.struct(*values)
    started = daily.withColumn("_changed", ~now.eqNullSafe(F.lag(now).over(in_order))).where("_changed")
    return started.select(
        "job_hash", F.row_number().over(in_order).alias("version"), *values,
        F.col(day_col).alias("valid_from"), F.lead(day_col).over(in_order).alias("valid_to"))
