"""Cleaning of raw posting batches.

All steps are narrow projections and filters: a raw batch is cleaned in the
same stage that scans it, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.city import normalize_city
from hirescope.functions.experience import parse_experience
from hirescope.functions.keys import job_hash
from hirescope.functions.salary import clean_salary
from hirescope.functions.skills import normalize_skills, skills_from_tags_or_text
from hirescope.functions.text import clean_text
from hirescope.schemas import CLEAN_POSTING

REQUIRED_RAW_FIELDS = ("job_title", "company_name", "location")


def drop_broken(raw: DataFrame) -> DataFrame:
    """Keep raw rows whose title, company and location are non-null and non-empty.

    The test runs on the uncleaned text, so a value made only of spaces passes
    here and becomes '' after cleaning.
    """
    cond = None
    for c in REQUIRED_RAW_FIELDS:
        ok = F.col(c).isNotNull() & (F.length(F.col(c)) > 0)
        cond = ok if cond is None else cond & ok
    return raw.filter(cond)


def clean_text_columns(df: DataFrame, columns=None) -> DataFrame:
    """Apply whitespace cleaning to the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    wanted = set(columns)
    return df.select([clean_text(F.col(c)).alias(c) if c in wanted else F.col(c)
                      for c in df.columns])


def posted_date_text(raw_posted: Column, as_of_day: str) -> Column:
    """Raw posting-day text, or the run day when it is null or ''."""
    return F.when(raw_posted.isNull() | (raw_posted == ""), F.lit(as_of_day)).otherwise(raw_posted)


def transform_postings(raw: DataFrame, as_of_day: str, keep=()) -> DataFrame:
    """Turn raw postings into clean postings with hash, city, skills and experience.

    ``as_of_day`` (yyyy-MM-dd) replaces a missing posting day. Columns named in
    ``keep`` (for example snapshot_date) are carried through after the clean
    columns. Text is cleaned once in a first projection; the hash, skills and
    experience are derived from the cleaned columns in a second one, which
    the optimizer keeps separate because its inputs are not cheap to repeat.
    """
    kept = drop_broken(raw)
    cleaned = kept.select(
        F.coalesce(F.col("job_id"), F.lit("")).alias("job_id"),
        clean_text(F.col("job_title")).alias("title"),
        clean_text(F.col("company_name")).alias("company"),
        normalize_city(F.col("location")).alias("location"),
        clean_salary(F.col("salary")).alias("salary_raw"),
        clean_text(F.col("experience_required")).alias("experience_raw"),
        normalize_skills(F.col("skills")).alias("_tags"),
        clean_text(F.col("job_description")).alias("description"),
        F.coalesce(F.col("source"), F.lit(rules.UNKNOWN_SOURCE)).alias("source"),
        posted_date_text(F.col("posted_date"), as_of_day).alias("posted_date"),
        F.coalesce(F.col("scraped_at"), F.lit("")).alias("scraped_at"),
        *[F.col(c) for c in keep],
    )
    low, high = parse_experience(F.col("experience_raw"), is_clean=True)
    return cleaned.select(
        "job_id",
        job_hash(F.col("title"), F.col("company"), F.col("location"), F.col("posted_date"))
        .alias("job_hash"),
        "title", "company", "location", "salary_raw", "experience_raw",
        skills_from_tags_or_text(F.col("_tags"), F.col("description")).alias("skills_raw"),
        "description", "source", "posted_date", "scraped_at",
        low.alias("min_experience"), high.alias("max_experience"),
        *[F.col(c) for c in keep],
    )


CLEAN_COLUMNS = tuple(f.name for f in CLEAN_POSTING.fields)
