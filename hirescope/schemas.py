"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TEXT_COLUMNS = (
    "job_id", "job_title", "company_name", "location", "salary",
    "experience_required", "job_description", "skills", "job_type",
    "posted_date", "source", "scraped_at",
)

# One job card as captured in a daily raw batch; every field is text.
RAW_POSTING = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("snapshot_date", T.DateType(), True)]
)

# Extracted cards carry their page and position on it.
CARD = T.StructType(
    [T.StructField("page_id", T.LongType(), True),
     T.StructField("card_index", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
)

CLEAN_POSTING = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("job_hash", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("salary_raw", T.StringType(), True),
    T.StructField("experience_raw", T.StringType(), True),
    T.StructField("skills_raw", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("posted_date", T.StringType(), True),
    T.StructField("scraped_at", T.StringType(), True),
    T.StructField("min_experience", T.IntegerType(), True),
    T.StructField("max_experience", T.IntegerType(), True),
])

STAGING = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("job_hash", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("salary_raw", T.StringType(), True),
    T.StructField("experience_raw", T.StringType(), True),
    T.StructField("skills_raw", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("posted_date", T.DateType(), True),
    T.StructField("scraped_at", T.TimestampNTZType(), True),
])
STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)
# Columns a later load replaces on a known job_hash; id and posted_date stay.
STAGING_UPDATED_COLUMNS = (
    "title", "company", "location", "salary_raw", "experience_raw",
    "skills_raw", "description", "source", "scraped_at",
)

SKILL_SEED = T.StructType([
    T.StructField("skill_name", T.StringType(), True),
    T.StructField("skill_category", T.StringType(), True),
])
COMPANY_SEED = T.StructType([
    T.StructField("company_name", T.StringType(), True),
    T.StructField("industry", T.StringType(), True),
])

SALARY_DECIMAL = T.DecimalType(18, 2)
