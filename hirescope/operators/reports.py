"""Analytical reports over the marts and the salary dimension.

Top-k reports use ``orderBy(...).limit(n)``, which Spark plans as a
distributed partial top-k (TakeOrderedAndProject); ranks over all cities use
the histogram rank of ``analytics``; the only global windows run over at
most n rows or a handful of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.numbers import percent, rounded_ratio
from hirescope.operators.analytics import median_from_positions, median_positions, rank_by_count


def _demand(skill_trends: DataFrame, keys) -> DataFrame:
    return skill_trends.groupBy(*keys).agg(F.sum("skill_frequency").cast("bigint")
                                           .alias("demand_frequency"))


def top_skills(skill_trends: DataFrame, n: int = 15) -> DataFrame:
    """The n skills with the largest summed frequency; ties at the cut by name."""
    demand = _demand(skill_trends, ["skill_name", "skill_category"])
    return demand.orderBy(F.col("demand_frequency").desc(), F.col("skill_name").asc(),
                          F.col("skill_category").asc()).limit(n)


def top_skills_brief(skill_trends: DataFrame, n: int = 10) -> DataFrame:
    demand = _demand(skill_trends, ["skill_name"])
    return demand.orderBy(F.col("demand_frequency").desc(), F.col("skill_name").asc()).limit(n)


def monthly_skill_demand(skill_trends: DataFrame) -> DataFrame:
    return skill_trends.groupBy("skill_name", "skill_category", "year", "month").agg(
        F.sum("skill_frequency").cast("bigint").alias("total_demand"))


def skill_mom_growth(skill_trends: DataFrame) -> DataFrame:
    """Monthly demand against the skill's previous observed month, in percent.

    The window is per skill over its months, so each partition is tiny.
    """
    monthly = monthly_skill_demand(skill_trends)
    w = Window.partitionBy("skill_name").orderBy("year", "month")
    prev = F.lag("total_demand", 1, 0).over(w).cast("bigint")
    with_prev = monthly.withColumn("prev_month_demand", prev)
    growth = F.when(F.col("prev_month_demand") == 0, F.lit(0.0)).otherwise(
        percent(F.col("total_demand") - F.col("prev_month_demand"), F.col("prev_month_demand")))
    return with_prev.select("skill_name", "skill_category", "month", "year", "total_demand",
                            "prev_month_demand", growth.alias("growth_rate_pct"))


def fastest_growing_skills(skill_trends: DataFrame, n: int = 10) -> DataFrame:
    """The n highest positive monthly growth rates; a skill may repeat."""
    growth = skill_mom_growth(skill_trends).filter(F.col("growth_rate_pct") > 0)
    order = [F.col("growth_pct").desc(), F.col("skill_name").asc(), F.col("year").asc(),
             F.col("month").asc()]
    top = growth.select("skill_name", "month", "year", "total_demand",
                        F.col("prev_month_demand").alias("prev_demand"),
                        F.col("growth_rate_pct").alias("growth_pct")).orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn("growth_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def salary_benchmark(salaries: DataFrame) -> DataFrame:
    """Mean, median, least and greatest disclosed pay over distinct salary texts.

    One histogram of disclosed midpoints, with each cell's count and
    extremes, gives every statistic in a single pass; the result always has
    one row.
    """
    disclosed = salaries.filter(F.col("avg_salary") > 0)
    hist = disclosed.groupBy("avg_salary").agg(
        F.count(F.lit(1)).alias("_n"), F.min("min_salary").alias("_lo"),
        F.max("max_salary").alias("_hi"))
    # The histogram holds one row per distinct midpoint, a small table.
    return median_positions(hist, "avg_salary", "_n").agg(
        rounded_ratio(F.sum(F.col("avg_salary") * F.col("_n")), F.sum("_n"))
        .alias("average_salary_inr"),
        F.round(median_from_positions("avg_salary", "_n"), 2).cast("double").alias("median_salary_inr"),
        F.round(F.min("_lo"), 2).cast("double").alias("minimum_salary_inr"),
        F.round(F.max("_hi"), 2).cast("double").alias("maximum_salary_inr"))


def city_ranking(location_trends: DataFrame) -> DataFrame:
    totals = location_trends.groupBy("city", "state", "is_remote").agg(
        F.sum("posting_count").cast("bigint").alias("total_postings"))
    return rank_by_count(totals, "total_postings", "city_rank")


def company_ranking(company_hiring: DataFrame, n: int = 20) -> DataFrame:
    """The n employers with most postings and their rank among all employers.

    Any employer with more postings than a kept one is itself kept, so the
    rank computed over the kept rows equals the global rank.
    """
    totals = company_hiring.groupBy("company_name", "industry").agg(
        F.sum("posting_count").cast("bigint").alias("total_postings"))
    top = totals.orderBy(F.col("total_postings").desc(), F.col("company_name").asc()).limit(n)
    rank = F.rank().over(Window.orderBy(F.col("total_postings").desc())).cast("bigint")
    return top.withColumn("company_rank", rank)


def salary_by_role_city(salary_trends: DataFrame) -> DataFrame:
    """Mean of the mart's mean pay, greatest upper bound and postings per title and city.

    The mean of means is taken in decimal (each mart mean to six places), so
    the sum does not depend on the order rows are added in and the rounding
    to two places is exact.
    """
    rows = salary_trends.filter(F.col("avg_avg_salary") > 0)
    out = rows.groupBy("job_title", "city").agg(
        F.round(F.avg(F.col("avg_avg_salary").cast("decimal(28,6)")), 2).cast("double").alias("avg_salary"),
        F.round(F.max("avg_max_salary"), 2).alias("max_salary"),
        F.sum("posting_count").cast("bigint").alias("total_postings"))
    return out.orderBy(F.col("avg_salary").desc_nulls_last(), "job_title", "city")


def remote_split(location_trends: DataFrame) -> DataFrame:
    totals = location_trends.groupBy("is_remote").agg(
        F.sum("posting_count").cast("bigint").alias("total_postings"))
    # At most two rows.
    grand = F.sum("total_postings").over(Window.partitionBy())
    work_type = F.when(F.col("is_remote"), "Remote").otherwise("On-site")
    return totals.select(work_type.alias("work_type"), "total_postings",
                         percent(F.col("total_postings"), grand).alias("percentage"))


def experience_distribution(experience_trends: DataFrame) -> DataFrame:
    per_bracket = experience_trends.groupBy("experience_bracket", "bracket_sort_order").agg(
        F.sum("posting_count").cast("bigint").alias("total_postings"),
        rounded_ratio(F.sum("avg_salary"), F.count("avg_salary")).alias("avg_salary_for_bracket"))
    # At most four brackets reach this window.
    grand = F.sum("total_postings").over(Window.partitionBy())
    return per_bracket.select("experience_bracket", F.col("bracket_sort_order").cast("int"),
                              "total_postings", "avg_salary_for_bracket",
                              percent(F.col("total_postings"), grand).alias("bracket_percentage")
                              ).orderBy("bracket_sort_order")


def entry_level_share(experience_trends: DataFrame) -> DataFrame:
    entry = F.col("experience_bracket") == rules.ENTRY_BRACKET
    sums = experience_trends.agg(
        F.sum(F.when(entry, F.col("posting_count"))).cast("bigint").alias("entry_jobs"),
        F.sum("posting_count").cast("bigint").alias("total_jobs"))
    return sums.select("entry_jobs", "total_jobs",
                       percent(F.col("entry_jobs"), F.col("total_jobs")).alias("entry_level_percentage"))


def city_remote_share(location_trends: DataFrame) -> DataFrame:
    out = location_trends.groupBy("city").agg(
        F.sum("posting_count").cast("bigint").alias("job_postings_count"),
        percent(F.sum(F.col("is_remote").cast("int")), F.count(F.lit(1))).alias("remote_jobs_percentage"))
    return out.orderBy(F.col("job_postings_count").desc(), "city")


def skill_active_days(skill_trends: DataFrame) -> DataFrame:
    return skill_trends.groupBy("skill_name").agg(F.count(F.lit(1)).alias("active_days"))


def city_active_days(location_trends: DataFrame) -> DataFrame:
    return location_trends.groupBy("city").agg(F.count(F.lit(1)).alias("active_days"))


def average_salary_all(salaries: DataFrame) -> DataFrame:
    """Unrounded mean midpoint over all distinct salary texts, zeros included."""
    return salaries.agg(F.try_divide(F.sum("avg_salary").cast("double"),
                                     F.count(F.lit(1)).cast("double")).alias("average_salary"))
