"""KPI measures of the dashboard, evaluated as DataFrames.

Ratios here are unrounded fractions. ``by`` lists optional grouping columns,
and a dashboard slicer is a filter applied to the input first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.numbers import fraction
from hirescope.operators.analytics import calendar_growth, median_from_positions, median_positions
from hirescope.operators.reports import fastest_growing_skills


def kpi_total_jobs(fact_or_star: DataFrame, by=()) -> DataFrame:
    return fact_or_star.groupBy(*by).agg(F.count(F.lit(1)).alias("total_jobs"))


def kpi_remote_ratio(star: DataFrame, by=()) -> DataFrame:
    remote = F.count_if(F.col("is_remote") == F.lit(True))
    ratio = F.coalesce(fraction(remote, F.count(F.lit(1))), F.lit(0.0))
    return star.groupBy(*by).agg(ratio.alias("remote_ratio"))


def kpi_job_growth(star: DataFrame, by=()) -> DataFrame:
    """Postings per calendar month against the month before, as a fraction."""
    dated = star.filter(F.col("full_date").isNotNull())
    monthly = dated.groupBy(*by, "year", "month").agg(F.count(F.lit(1)).alias("total_jobs"))
    return calendar_growth(monthly, "total_jobs", "prev_jobs", by)


def skill_demand_in_calendar(skill_trends: DataFrame, calendar_start: str = rules.CALENDAR_START,
                             calendar_end: str = rules.CALENDAR_END) -> DataFrame:
    """Mart rows tied to the calendar by day; rows outside it are dropped."""
    return skill_trends.filter(F.col("posted_date").between(
        F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date")))


def kpi_skill_growth(skill_trends: DataFrame, by=(), calendar_start: str = rules.CALENDAR_START,
                     calendar_end: str = rules.CALENDAR_END) -> DataFrame:
    """Summed skill demand per calendar month against the month before."""
    tied = skill_demand_in_calendar(skill_trends, calendar_start, calendar_end)
    monthly = tied.groupBy(*by, "year", "month").agg(
        F.sum("skill_frequency").cast("bigint").alias("demand"))
    return calendar_growth(monthly, "demand", "prev_demand", by)


def kpi_median_salary(salaries: DataFrame) -> DataFrame:
    """Median midpoint over all distinct salary texts, zeros included; one row."""
    hist = salaries.groupBy("avg_salary").agg(F.count(F.lit(1)).alias("_n"))
    # The histogram holds one row per distinct midpoint, a small table.
    return median_positions(hist, "avg_salary", "_n").agg(
        median_from_positions("avg_salary", "_n").cast("double").alias("median_salary"))


def kpi_highest_salary(salaries: DataFrame) -> DataFrame:
    return salaries.agg(F.max("max_salary").alias("highest_salary"))


def kpi_entry_ratio(experience_trends: DataFrame, by=()) -> DataFrame:
    entry = F.sum(F.when(F.col("experience_bracket") == rules.ENTRY_BRACKET, F.col("posting_count")))
    ratio = F.coalesce(fraction(entry, F.sum("posting_count")), F.lit(0.0))
    return experience_trends.groupBy(*by).agg(ratio.alias("entry_ratio"))


def _top_one(df: DataFrame, key: str, value: str) -> DataFrame:
    totals = df.groupBy(key).agg(F.sum(value).alias("_total"))
    return totals.orderBy(F.col("_total").desc(), F.col(key).asc()).limit(1).select(key)


def kpi_top_company(company_hiring: DataFrame) -> DataFrame:
    return _top_one(company_hiring, "company_name", "posting_count")


def kpi_top_skill(skill_trends: DataFrame) -> DataFrame:
    return _top_one(skill_trends, "skill_name", "skill_frequency")


def kpi_top_city(location_trends: DataFrame) -> DataFrame:
    return _top_one(location_trends, "city", "posting_count")


def kpi_fastest_skill(skill_trends: DataFrame) -> DataFrame:
    return fastest_growing_skills(skill_trends, 1).select("skill_name", "year", "month",
                                                          "growth_pct")
