"""Star schema: five dimensions, the posting fact and its wide resolution.

Every dimension row is a pure function of its natural key (company name,
city, salary text, skill name, day), and every fact key is recomputed from
the posting's attributes. ``star_join`` uses that: it derives the dimension
attributes inside one projection over ``jobs`` instead of joining the
posting table to four dimensions, so the widest table of the warehouse is
built without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.city import city_country, city_state, is_remote_city
from hirescope.functions.keys import (company_key, date_key, location_key, salary_key,
                                      skill_key)
from hirescope.functions.salary import salary_bounds
from hirescope.functions.text import is_blank


def industry(company_name: Column, industries=rules.INDUSTRIES) -> Column:
    expr = None
    for name, members in industries:
        cond = company_name.isin(list(members))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit(rules.DEFAULT_INDUSTRY))


def has_company_row(company_name: Column) -> Column:
    return ~is_blank(company_name)


def has_location_row(city: Column) -> Column:
    return ~is_blank(city)


def dim_company(jobs: DataFrame) -> DataFrame:
    names = jobs.filter(has_company_row(F.col("company_name"))).select("company_name").distinct()
    return names.select(company_key(F.col("company_name")).alias("company_key"),
                        "company_name", industry(F.col("company_name")).alias("industry"))


def location_attributes(city: Column) -> list[Column]:
    return [city_state(city).alias("state"), city_country(city).alias("country"),
            is_remote_city(city).alias("is_remote")]


def dim_location(jobs: DataFrame) -> DataFrame:
    cities = jobs.filter(has_location_row(F.col("city"))).select("city").distinct()
    c = F.col("city")
    return cities.select(location_key(c).alias("location_key"), "city", *location_attributes(c))


def dim_skill(skills: DataFrame) -> DataFrame:
    pairs = skills.select("skill_name", "skill_category").distinct()
    return pairs.select(skill_key(F.col("skill_name")).alias("skill_key"),
                        "skill_name", "skill_category")


def dim_date(calendar: DataFrame) -> DataFrame:
    return calendar.select("date_key", "full_date", "month", "quarter", "year")


def salary_attributes(salary_raw: Column) -> list[Column]:
    low, high, mid = salary_bounds(salary_raw)
    return [low.alias("min_salary"), high.alias("max_salary"), mid.alias("avg_salary")]


def dim_salary(jobs: DataFrame) -> DataFrame:
    """Each distinct non-null salary text parsed once into rupee bounds."""
    texts = jobs.filter(F.col("salary_raw").isNotNull()).select("salary_raw").distinct()
    s = F.col("salary_raw")
    return texts.select(salary_key(s).alias("salary_key"), "salary_raw",
                        *salary_attributes(s), F.lit(rules.CURRENCY).alias("currency"))


def fact_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        F.md5(F.col("job_hash")).alias("job_key"),
        "job_hash",
        company_key(F.col("company_name")).alias("company_key"),
        location_key(F.col("city")).alias("location_key"),
        date_key(F.col("posted_date")).alias("date_key"),
        salary_key(F.col("salary_raw")).alias("salary_key"),
        F.lit(1).alias("posting_count"),
    )


STAR_COLUMNS = (
    "job_key", "job_hash", "job_title", "company_name", "industry", "city", "state",
    "country", "is_remote", "full_date", "year", "quarter", "month", "salary_raw",
    "min_salary", "max_salary", "avg_salary", "posting_count",
)


def star_join(jobs: DataFrame, calendar_start: str = rules.CALENDAR_START,
              calendar_end: str = rules.CALENDAR_END) -> DataFrame:
    """One wide row per posting with its four dimensions resolved (left match).

    A key with no dimension row (blank employer or city, null salary, a day
    outside the calendar) gives nulls in that dimension's columns.
    """
    company = F.col("company_name")
    city = F.col("city")
    day = F.col("posted_date")
    salary = F.col("salary_raw")
    has_company = has_company_row(company)
    has_location = has_location_row(city)
    in_calendar = day.between(F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date"))
    has_salary = salary.isNotNull()
    low, high, mid = salary_bounds(salary)

    def only(cond: Column, value: Column, name: str) -> Column:
        return F.when(cond, value).alias(name)

    return jobs.select(
        F.md5(F.col("job_hash")).alias("job_key"),
        "job_hash",
        "job_title",
        only(has_company, company, "company_name"),
        only(has_company, industry(company), "industry"),
        only(has_location, city, "city"),
        only(has_location, city_state(city), "state"),
        only(has_location, city_country(city), "country"),
        only(has_location, is_remote_city(city), "is_remote"),
        only(in_calendar, day, "full_date"),
        only(in_calendar, F.year(day), "year"),
        only(in_calendar, F.quarter(day), "quarter"),
        only(in_calendar, F.month(day), "month"),
        only(has_salary, salary, "salary_raw"),
        only(has_salary, low, "min_salary"),
        only(has_salary, high, "max_salary"),
        only(has_salary, mid, "avg_salary"),
        F.lit(1).alias("posting_count"),
    )
