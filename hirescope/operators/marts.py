"""Trend marts over the deduplicated postings.

The marts attach dimension attributes by recomputing them from the natural
key rather than joining ``jobs`` to a dimension: the dimension holds exactly
one row per non-blank key and its attributes are functions of that key, so
the inner join reduces to a filter. Each mart is then one partial
aggregation (map-side combine absorbs hot keys such as the largest employer
or the skill sql) and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.city import city_country, city_state, is_remote_city
from hirescope.functions.experience import HYPHEN_OR_EN_DASH, experience_bracket, parse_experience
from hirescope.operators.analytics import rank_by_count
from hirescope.functions.salary import salary_bounds
from hirescope.operators.star import has_company_row, has_location_row, industry, salary_attributes


def mart_skill_trends(skill_rows: DataFrame) -> DataFrame:
    """Postings per skill and posting day (skill_rows from ``skill_postings``)."""
    matched = skill_rows.filter(F.col("job_hash").isNotNull())
    counts = matched.groupBy("skill_name", "skill_category", "posted_date").agg(
        F.count(F.lit(1)).alias("skill_frequency"))
    return counts.select("skill_name", "skill_category", "posted_date",
                         F.month("posted_date").alias("month"),
                         F.year("posted_date").alias("year"), "skill_frequency")


def mart_salary_trends(jobs: DataFrame) -> DataFrame:
    """Mean pay and count per title, employer, city and day over disclosed pay."""
    priced = jobs.filter(F.col("salary_raw").isNotNull()).select(
        "job_title", "company_name", "city", "posted_date", *salary_attributes(F.col("salary_raw")))
    disclosed = priced.filter(F.col("avg_salary") > 0)

    def mean(c: str):
        return (F.sum(c).cast("double") / F.count(F.lit(1))).alias(f"avg_{c}")

    return disclosed.groupBy("job_title", "company_name", "city", "posted_date").agg(
        mean("min_salary"), mean("max_salary"), mean("avg_salary"),
        F.count(F.lit(1)).alias("posting_count"))


def mart_location_trends(jobs: DataFrame) -> DataFrame:
    located = jobs.filter(has_location_row(F.col("city")))
    counts = located.groupBy("city", "posted_date").agg(F.count(F.lit(1)).alias("posting_count"))
    c = F.col("city")
    return counts.select("city", city_state(c).alias("state"), city_country(c).alias("country"),
                         is_remote_city(c).alias("is_remote"), "posted_date", "posting_count")


def mart_company_hiring(jobs: DataFrame) -> DataFrame:
    named = jobs.filter(has_company_row(F.col("company_name")))
    counts = named.groupBy("company_name", "posted_date").agg(
        F.count(F.lit(1)).alias("posting_count"))
    return counts.select("company_name", industry(F.col("company_name")).alias("industry"),
                         "posted_date", "posting_count")


def experience_brackets(jobs: DataFrame) -> DataFrame:
    """Per posting: experience range (hyphen or en dash), salary and bracket."""
    low, high = parse_experience(F.col("experience_raw"), HYPHEN_OR_EN_DASH)
    with_exp = jobs.select(
        "job_hash", "job_title", "company_name", "city", "experience_raw", "posted_date",
        F.month("posted_date").alias("month"), F.year("posted_date").alias("year"),
        low.alias("min_exp"), high.alias("max_exp"),
        *[F.when(F.col("salary_raw").isNotNull(), c).alias(name)
          for c, name in zip(salary_bounds(F.col("salary_raw")),
                             ("min_salary", "max_salary", "avg_salary"))],
    )
    label, order = experience_bracket(F.col("min_exp"))
    return with_exp.select("*", label.alias("experience_bracket"),
                           order.cast("int").alias("bracket_sort_order"))


MART_EXPERIENCE_GROUP = (
    "experience_bracket", "bracket_sort_order", "job_title", "company_name", "city",
    "posted_date", "month", "year", "min_exp", "max_exp", "avg_salary",
)


def experience_groups(brackets: DataFrame) -> DataFrame:
    """Grouped experience demand with the group's mean salary, bracketed rows only."""
    specified = brackets.filter(F.col("experience_bracket") != rules.UNSPECIFIED_BRACKET[0])
    groups = specified.groupBy(*MART_EXPERIENCE_GROUP).agg(
        F.count(F.lit(1)).alias("posting_count"))
    # avg_salary is a grouping column, so the group's mean salary is that value.
    return groups.withColumn("avg_salary_for_bracket", F.col("avg_salary").cast("double"))


def mart_experience_trends(brackets: DataFrame) -> DataFrame:
    """Grouped experience demand with a demand rank inside each bracket."""
    return rank_experience_groups(experience_groups(brackets))


def rank_experience_groups(groups: DataFrame) -> DataFrame:
    """Add each group's demand rank inside its bracket (ties share a rank)."""
    ranked = rank_by_count(groups, "posting_count", "bracket_demand_rank", ["experience_bracket"])
    return ranked.select(*MART_EXPERIENCE_GROUP, "posting_count", "avg_salary_for_bracket",
                         "bracket_demand_rank")
