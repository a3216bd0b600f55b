"""Datasets behind the dashboard visuals.

Pay statistics per group use only the group's postings with a positive
midpoint; volumes count every posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numbers import fraction
from hirescope.operators import measures, reports
from hirescope.operators.analytics import median_from_positions, median_positions


def _disclosed_mean(col: str = "avg_salary"):
    disclosed = F.when(F.col(col) > 0, F.col(col))
    return F.try_divide(F.sum(disclosed).cast("double"), F.count(disclosed).cast("double"))


def executive_overview(total_jobs: DataFrame, average_salary: DataFrame, remote_ratio: DataFrame,
                       entry_ratio: DataFrame, top_company: DataFrame, top_skill: DataFrame,
                       top_city: DataFrame, fastest_skill: DataFrame,
                       job_growth: DataFrame) -> DataFrame:
    """One row of tracked KPIs; each input is a one-row (or empty) measure result."""
    latest = (job_growth.orderBy(F.col("year").desc(), F.col("month").desc()).limit(1)
              .select(F.col("growth_ratio").alias("latest_job_growth")))
    parts = [
        total_jobs.select(F.col("total_jobs").cast("bigint")),
        average_salary.select("average_salary"),
        remote_ratio.select("remote_ratio"),
        entry_ratio.select("entry_ratio"),
        top_company.select(F.col("company_name").alias("top_company")),
        top_skill.select(F.col("skill_name").alias("top_skill")),
        top_city.select(F.col("city").alias("top_city")),
        fastest_skill.select(F.col("skill_name").alias("fastest_skill")),
        latest,
    ]
    # Every part has at most one row; a left join on a constant keeps the
    # single row even when a measure is empty.
    row = parts[0].withColumn("_k", F.lit(0))
    for p in parts[1:]:
        row = row.join(p.withColumn("_k", F.lit(0)), on="_k", how="left")
    return row.drop("_k")


def hiring_trend(star: DataFrame) -> DataFrame:
    """Postings along year > quarter > month with subtotals at every level."""
    rolled = star.rollup("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("total_jobs"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), F.col("year").cast("int"),
                         F.col("quarter").cast("int"), F.col("month").cast("int"), "total_jobs")


def industry_mix(star: DataFrame) -> DataFrame:
    per = star.groupBy("industry").agg(F.count(F.lit(1)).alias("total_jobs"))
    # One row per industry: a small table.
    grand = F.sum("total_jobs").over(Window.partitionBy())
    return per.select("industry", "total_jobs", fraction(F.col("total_jobs"), grand).alias("share"))


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def _month_matrix(df: DataFrame, value: str, keys) -> DataFrame:
    pivoted = df.groupBy(*keys).pivot("month", list(range(1, 13))).agg(F.first(value))
    return pivoted.select(*keys, *[F.col(str(m)).alias(name)
                                   for m, name in zip(range(1, 13), MONTH_COLUMNS)])


def skill_growth_heatmap(skill_trends: DataFrame) -> DataFrame:
    growth = measures.kpi_skill_growth(skill_trends, by=["skill_category", "skill_name"])
    return _month_matrix(growth, "growth_ratio", ["skill_category", "skill_name", "year"])


def skill_demand_heatmap(skill_trends: DataFrame) -> DataFrame:
    monthly = skill_trends.groupBy("skill_category", "skill_name", "year", "month").agg(
        F.sum("skill_frequency").cast("bigint").alias("demand"))
    return _month_matrix(monthly, "demand", ["skill_category", "skill_name", "year"])


def category_growth_trend(skill_trends: DataFrame) -> DataFrame:
    return measures.kpi_skill_growth(skill_trends, by=["skill_category"]).select(
        "skill_category", "year", "month", "demand", "prev_demand", "growth_ratio")


def salary_by_role(star: DataFrame) -> DataFrame:
    """Mean, median and highest disclosed pay per title, highest mean first.

    Everything comes from one histogram of (title, disclosed midpoint) with
    the count and the largest upper bound of each cell; undisclosed postings
    form a null cell, so every title keeps its row.
    """
    disclosed = F.col("avg_salary") > 0
    hist = star.groupBy("job_title", F.when(disclosed, F.col("avg_salary")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(disclosed, F.col("max_salary"))).alias("_mx"))
    counted = F.when(F.col("_v").isNotNull(), F.col("_n"))
    out = median_positions(hist, "_v", "_n", ["job_title"]).groupBy("job_title").agg(
        F.try_divide(F.sum(F.col("_v") * F.col("_n")).cast("double"),
                     F.sum(counted).cast("double")).alias("avg_salary"),
        median_from_positions("_v", "_n").cast("double").alias("median_salary"),
        F.max("_mx").cast("double").alias("highest_salary"))
    return out.orderBy(F.col("avg_salary").desc_nulls_last(), F.col("job_title"))


def salary_by_city(star: DataFrame) -> DataFrame:
    work_type = (F.when(F.col("is_remote") == F.lit(True), "Remote")
                 .when(F.col("is_remote") == F.lit(False), "On-site"))
    return (star.withColumn("work_type", work_type)
            .groupBy("city", "work_type").agg(_disclosed_mean().alias("avg_salary")))


def salary_by_company(star: DataFrame) -> DataFrame:
    return star.groupBy("company_name").agg(
        _disclosed_mean().alias("avg_salary"),
        F.max("max_salary").cast("double").alias("highest_salary"),
        F.count(F.lit(1)).alias("total_jobs"))


def jobs_by_city(star: DataFrame) -> DataFrame:
    return star.groupBy("city", "state", "country").agg(F.count(F.lit(1)).alias("total_jobs"))


def experience_vs_salary(brackets: DataFrame) -> DataFrame:
    return brackets.groupBy("min_exp", "job_title").agg(_disclosed_mean().alias("avg_salary"))


def salary_distribution(star: DataFrame) -> DataFrame:
    return star.groupBy("min_salary", "max_salary").agg(F.count(F.lit(1)).alias("total_jobs"))


__all__ = ["executive_overview", "hiring_trend", "industry_mix", "skill_growth_heatmap",
           "skill_demand_heatmap", "category_growth_trend", "salary_by_role", "salary_by_city",
           "salary_by_company", "jobs_by_city", "experience_vs_salary", "salary_distribution",
           "reports"]
