"""Comparable yearly pay, and what each skill pays over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.skills import skill_category, split_skill_list
from hirescope.operators.analytics import median_from_positions, median_positions

NUMBER = r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?"
LAKH_UNITS = ("lac", "lakh", "lpa")


def annual_bounds(salary_raw: Column) -> tuple[Column, Column]:
    """Lowest and highest rupees per year of a salary text; null without a number.

    Only the text's first two numbers count. They are read in lakhs and per
    month where the text says so.
    """
    numbers = F.transform(F.regexp_extract_all(salary_raw, F.lit(NUMBER), 0),
                          lambda n: F.regexp_replace(n, ",", "").cast("double"))
    first, second = F.get(numbers, F.lit(0)), F.get(numbers, F.lit(1))
    text = F.lower(salary_raw)
    unit = F.when(text.rlike("|".join(LAKH_UNITS)), 100_000.0).otherwise(1.0)
    period = F.when(F.contains(text, F.lit("month")), 12.0).otherwise(1.0)
    return F.least(first, second) * unit * period, F.greatest(first, second) * unit * period


def annual_pay(jobs: DataFrame) -> DataFrame:
    """Each distinct salary text with its yearly bounds."""
    low, high = annual_bounds(F.col("salary_raw"))
    texts = jobs.where(F.col("salary_raw").isNotNull()).select("salary_raw").distinct()
    return texts.select("salary_raw", low.alias("min_annual"), high.alias("max_annual"))


def skill_pay_trend(jobs: DataFrame) -> DataFrame:
    """Median yearly pay per skill and month, and its change since the skill's previous month.

    Postings without pay above 0 do not count. Medians are read off a
    histogram of pay, so a skill that most postings name is no burden.
    """
    low, high = annual_bounds(F.col("salary_raw"))
    paid = jobs.select("posted_date", ((low + high) / 2).alias("pay"), "skills_raw").where("pay > 0")
    named = paid.select(F.explode(split_skill_list(F.col("skills_raw"))).alias("skill_name"),
                        F.year("posted_date").alias("year"), F.month("posted_date").alias("month"), "pay")
    keys = ["skill_name", "year", "month"]
    histogram = named.groupBy(*keys, "pay").agg(F.count(F.lit(1)).alias("postings"))
    monthly = median_positions(histogram, "pay", "postings", keys).groupBy(*keys).agg(
        F.sum("postings").alias("paid_postings"), median_from_positions("pay", "postings").alias("median_pay"))
    before = F.lag("median_pay").over(Window.partitionBy("skill_name").orderBy("year", "month"))
    monthly = monthly.withColumn("prev_median_pay", F.coalesce(before, F.lit(0.0)))
    change = (F.col("median_pay") - F.col("prev_median_pay")) * 100 / F.col("prev_median_pay")
    return monthly.select(
        "skill_name", skill_category(F.col("skill_name")).alias("skill_category"), "year", "month",
        "paid_postings", "median_pay", "prev_median_pay",
        F.when(F.col("prev_median_pay") == 0, 0.0).otherwise(change).alias("growth_rate_pct"))
