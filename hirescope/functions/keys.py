"""Content keys of postings and dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import strip_whitespace


def job_hash(title: Column, company: Column, city: Column, posted_date_text: Column) -> Column:
    """MD5 of the stripped, lower-cased parts joined by '|'; nulls count as ''."""
    parts = [F.lower(strip_whitespace(F.coalesce(c, F.lit(""))))
             for c in (title, company, city, posted_date_text)]
    return F.md5(F.concat_ws("|", *parts))


def company_key(company_name: Column) -> Column:
    return F.md5(company_name)


def location_key(city: Column) -> Column:
    flag = F.when(city == rules.REMOTE_CITY, "true").otherwise("false")
    return F.md5(F.concat(city, F.lit("_"), flag))


def salary_key(salary_raw: Column) -> Column:
    return F.md5(salary_raw)


def skill_key(skill_name: Column) -> Column:
    return F.md5(skill_name)


def date_key(day: Column) -> Column:
    """Integer yyyyMMdd of a date; null stays null."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def staging_id(job_hash_col: Column) -> Column:
    """Row id of a newly inserted posting: its hash's first 15 hex digits as a number."""
    return F.conv(F.substring(job_hash_col, 1, 15), 16, 10).cast("bigint")
