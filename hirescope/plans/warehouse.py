"""The warehouse built from one staging table.

``Warehouse`` holds the lazily built models of one build: the staging
views, ``jobs``, the star schema, the marts and everything reported from
them. Each accessor returns a DataFrame; building one does not compute
another unless it depends on it, and Catalyst prunes every unused column
back to the staging scan.

``jobs`` is the single posting-level table every mart reads. For a full
build, or any job that reads it more than once (``materialize_jobs``), it is
written once as a parquet table in the shared folder, which cuts lineage,
survives the loss of executors and lets each reader prune columns.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirescope import rules
from hirescope.operators import marts, models, star
from hirescope.session import new_run_folder, resolve_as_of
from hirescope.sources.tables import read_table


class Warehouse:
    def __init__(self, spark: SparkSession, staging: DataFrame, as_of: dt.datetime,
                 calendar_start: str = rules.CALENDAR_START,
                 calendar_end: str = rules.CALENDAR_END):
        self.spark = spark
        self.staging = staging
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of=None) -> "Warehouse":
        """Warehouse over ``<folder>/staging_jobs.parquet``."""
        return cls(spark, read_table(spark, folder, "staging_jobs"),
                   resolve_as_of(spark, as_of))

    def materialize_jobs(self) -> None:
        """Write ``jobs`` once as a parquet table in the shared folder and use it from then on.

        Every model read after this scans the written table, with its own
        columns pruned, instead of re-reading staging and repeating the
        deduplication shuffle. No model reads the description, which is most
        of a posting's bytes, so it is left out.
        """
        path = f"{new_run_folder(self.spark, 'jobs')}/int_deduplicate_jobs"
        narrow = self.jobs.drop("job_description")
        narrow.write.parquet(path)
        self.jobs = self.spark.read.schema(narrow.schema).parquet(path)

    # Staging and intermediate models.
    @cached_property
    def stg_jobs(self) -> DataFrame:
        return models.stg_jobs(self.staging, self.as_of)

    @cached_property
    def stg_companies(self) -> DataFrame:
        return models.stg_companies(self.staging)

    @cached_property
    def stg_locations(self) -> DataFrame:
        return models.stg_locations(self.staging)

    @cached_property
    def stg_skills(self) -> DataFrame:
        return models.stg_skills(self.staging)

    @cached_property
    def jobs(self) -> DataFrame:
        return models.int_deduplicate_jobs(self.stg_jobs)

    @cached_property
    def skill_postings(self) -> DataFrame:
        return models.skill_postings(self.jobs)

    @cached_property
    def int_skills_exploded(self) -> DataFrame:
        return self.skill_postings.select("job_hash", "skill_name", "skill_category")

    @cached_property
    def calendar(self) -> DataFrame:
        return models.calendar(self.spark, self.calendar_start, self.calendar_end)

    # Star schema.
    @cached_property
    def dim_company(self) -> DataFrame:
        return star.dim_company(self.jobs)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.jobs)

    @cached_property
    def dim_skill(self) -> DataFrame:
        return star.dim_skill(self.int_skills_exploded)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.calendar)

    @cached_property
    def dim_salary(self) -> DataFrame:
        return star.dim_salary(self.jobs)

    @cached_property
    def fact_jobs(self) -> DataFrame:
        return star.fact_jobs(self.jobs)

    @cached_property
    def star(self) -> DataFrame:
        return star.star_join(self.jobs, self.calendar_start, self.calendar_end)

    # Marts.
    @cached_property
    def mart_skill_trends(self) -> DataFrame:
        return marts.mart_skill_trends(self.skill_postings)

    @cached_property
    def mart_salary_trends(self) -> DataFrame:
        return marts.mart_salary_trends(self.jobs)

    @cached_property
    def mart_location_trends(self) -> DataFrame:
        return marts.mart_location_trends(self.jobs)

    @cached_property
    def mart_company_hiring(self) -> DataFrame:
        return marts.mart_company_hiring(self.jobs)

    @cached_property
    def experience_brackets(self) -> DataFrame:
        return marts.experience_brackets(self.jobs)

    @cached_property
    def experience_groups(self) -> DataFrame:
        """The experience mart without its rank column, for totals and shares."""
        return marts.experience_groups(self.experience_brackets)

    @cached_property
    def mart_experience_trends(self) -> DataFrame:
        return marts.rank_experience_groups(self.experience_groups)

    PUBLISHED_TABLES = (
        "dim_company", "dim_location", "dim_skill", "dim_date", "dim_salary", "fact_jobs",
        "mart_skill_trends", "mart_salary_trends", "mart_location_trends",
        "mart_company_hiring", "mart_experience_trends",
    )
    VIEWS = ("stg_jobs", "stg_companies", "stg_locations", "stg_skills",
             "int_deduplicate_jobs", "int_skills_exploded")

    def relation(self, name: str) -> DataFrame:
        if name == "int_deduplicate_jobs":
            return self.jobs
        if name == "staging_jobs":
            return self.staging
        return getattr(self, name)

    def relations(self) -> dict[str, DataFrame]:
        """Every named relation of the build, for the quality checks."""
        out = {name: self.relation(name) for name in self.VIEWS + self.PUBLISHED_TABLES}
        out["staging_jobs"] = self.staging
        out["raw_data.dim_date"] = self.calendar
        return out
