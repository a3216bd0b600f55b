"""Staging and intermediate models of the warehouse.

``jobs`` (int_deduplicate_jobs) is the one posting-level table everything
else derives from; the warehouse plan persists it once per build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.keys import date_key
from hirescope.functions.skills import skill_category, split_skill_list
from hirescope.functions.text import is_blank

JOB_COLUMNS = (
    "staging_id", "job_hash", "job_title", "company_name", "city", "salary_raw",
    "experience_raw", "skills_raw", "job_description", "source", "posted_date",
    "scraped_at",
)


def stg_jobs(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staging rows under model names; missing day and scrape time become the run time."""
    return staging.select(
        F.col("id").alias("staging_id"),
        "job_hash",
        F.col("title").alias("job_title"),
        F.col("company").alias("company_name"),
        F.col("location").alias("city"),
        "salary_raw", "experience_raw", "skills_raw",
        F.col("description").alias("job_description"),
        "source",
        F.coalesce(F.col("posted_date"), F.lit(as_of.date())).alias("posted_date"),
        F.coalesce(F.col("scraped_at"), F.lit(as_of).cast("timestamp_ntz")).alias("scraped_at"),
    )


def stg_companies(staging: DataFrame) -> DataFrame:
    """Distinct space-trimmed, non-blank employers with a placeholder industry."""
    name = F.trim(F.col("company"))
    return (staging.filter(~is_blank(F.col("company")))
            .select(name.alias("company_name")).distinct()
            .withColumn("industry", F.lit(rules.STAGING_INDUSTRY)))


def stg_locations(staging: DataFrame) -> DataFrame:
    """Distinct lower-cased, space-trimmed, non-blank cities with a remote flag."""
    city = F.lower(F.trim(F.col("location")))
    return (staging.filter(~is_blank(F.col("location")))
            .select(city.alias("city")).distinct()
            .withColumn("is_remote", F.col("city") == rules.REMOTE_CITY))


def stg_skills(staging: DataFrame) -> DataFrame:
    """Distinct skills named in staging lists, split at commas only."""
    return (staging.select(F.explode(split_skill_list(F.col("skills_raw"))).alias("skill_name"))
            .distinct())


def int_deduplicate_jobs(stg: DataFrame) -> DataFrame:
    """One row per job_hash: the latest scraped_at, then the smallest staging id.

    Staging is scanned and shuffled once, with the columns that a query uses.
    Each task passes on one row per hash, so a hash with many rows is no
    burden. Rows with a null job_hash form one group.
    """
    order = Window.partitionBy("job_hash").orderBy(F.desc_nulls_last("scraped_at"), F.asc_nulls_last("staging_id"))
    ranked = stg.select(*JOB_COLUMNS, F.row_number().over(order).alias("_place"))
    return ranked.where("_place = 1").select(*JOB_COLUMNS)


def skill_postings(jobs: DataFrame) -> DataFrame:
    """One row per (posting, skill) with category and the posting day.

    Because jobs holds one row per job_hash, removing repeats inside each
    row's list gives distinct (job_hash, skill_name) pairs without a shuffle.
    """
    exploded = jobs.select("job_hash", "posted_date",
                           F.explode(split_skill_list(F.col("skills_raw"))).alias("skill_name"))
    return exploded.withColumn("skill_category", skill_category(F.col("skill_name")))


def int_skills_exploded(jobs: DataFrame) -> DataFrame:
    return skill_postings(jobs).select("job_hash", "skill_name", "skill_category")


def calendar(spark: SparkSession, start: str = rules.CALENDAR_START,
             end: str = rules.CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive, keyed yyyyMMdd."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(max(days, 0)).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
    )
