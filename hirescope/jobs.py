"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that read the staging table build a ``Warehouse`` over it; jobs that
read raw batches clean them on the fly. The run time used to fill missing
days comes from ``hirescope.session.resolve_as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.city import normalize_city as city_of
from hirescope.functions.experience import parse_experience as experience_range
from hirescope.functions.keys import job_hash as hash_of
from hirescope.functions.salary import clean_salary as salary_text
from hirescope.functions.skills import normalize_skills as skills_of
from hirescope.functions.skills import skills_with_fallback
from hirescope.functions.text import clean_text as clean
from hirescope.operators import batch_quality as batches
from hirescope.operators import bundles, cleaning, dashboards, history, measures, openings, pay, quality, reports, vacancies
from hirescope.operators.cleaning import posted_date_text
from hirescope import schemas
from hirescope.plans import ingest, nightly, publish, refresh
from hirescope.plans.warehouse import Warehouse
from hirescope.session import new_run_folder, resolve_as_of
from hirescope.sources import pages
from hirescope.sources.releases import Releases
from hirescope.sources.snapshots import read_snapshot, write_snapshot
from hirescope.sources.tables import read_table


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def _wh_shared(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose ``jobs`` is written once as a table first.

    For jobs that read many models at once (checks, the overview): each model
    would otherwise re-read staging and repeat the deduplication shuffle,
    because the models prune different columns and so share no exchange.
    """
    wh = Warehouse.from_folder(spark, folder)
    wh.materialize_jobs()
    return wh


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_postings")


def _as_of_day(spark: SparkSession) -> str:
    return resolve_as_of(spark).date().isoformat()


# Cleaning of raw postings.

def drop_broken(spark: SparkSession, folder: str) -> DataFrame:
    """Raw postings with a non-empty title, company and location."""
    return cleaning.drop_broken(_raw(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw postings with whitespace normalised in every text column."""
    return cleaning.clean_text_columns(_raw(spark, folder))


def normalize_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw location and its normalised city."""
    locations = _raw(spark, folder).select("location").distinct()
    return locations.select("location", city_of(F.col("location")).alias("city"))


def parse_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct experience text and its (min, max) years."""
    texts = _raw(spark, folder).select("experience_required").distinct()
    low, high = experience_range(F.col("experience_required"))
    return texts.select("experience_required", low.alias("min_experience"),
                        high.alias("max_experience"))


def normalize_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw tag list and its canonical form."""
    lists = _raw(spark, folder).select("skills").distinct()
    return lists.select("skills", skills_of(F.col("skills")).alias("skills_clean"))


def infer_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (tags, description) pair and the resulting skill list."""
    pairs = _raw(spark, folder).select("skills", "job_description").distinct()
    return pairs.select("skills", "job_description",
                        skills_with_fallback(F.col("skills"), F.col("job_description"))
                        .alias("skills_raw"))


def clean_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw salary text and its cleaned form."""
    texts = _raw(spark, folder).select("salary").distinct()
    return texts.select("salary", salary_text(F.col("salary")).alias("salary_raw"))


def job_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (title, company, location, day) and its content key."""
    keys = _raw(spark, folder).select("job_title", "company_name", "location", "posted_date").distinct()
    posted = posted_date_text(F.col("posted_date"), _as_of_day(spark))
    return keys.select("job_title", "company_name", "location", "posted_date",
                       hash_of(clean(F.col("job_title")), clean(F.col("company_name")),
                               city_of(F.col("location")), posted).alias("job_hash"))


def transform_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings of every raw batch."""
    return cleaning.transform_postings(_raw(spark, folder), _as_of_day(spark))


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """How long each posting key stayed listed across the raw batches, and pay changes."""
    clean = cleaning.transform_postings(_raw(spark, folder), _as_of_day(spark), keep=("snapshot_date",))
    return history.posting_history(clean)


def batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw batch day: cards, broken, repeated and late cards, unreadable times and days, postings."""
    return batches.batch_quality(_raw(spark, folder), _as_of_day(spark))


def open_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings open in each city on each day, and how many opened and closed."""
    raw = _raw(spark, folder)
    last_day = raw.agg(F.max("snapshot_date")).first()[0]
    return openings.open_postings(ingest.clean_batches(raw, resolve_as_of(spark)), last_day)


def reconcile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day, postings that staging lacks or holds out of date.

    The missing postings are written by day and job_hash, as ``missing`` in
    the run's folder, so that they can be loaded again.
    """
    raw = _raw(spark, folder)
    run = _run(spark, "reconcile")
    clean_raw = ingest.clean_batches(raw, resolve_as_of(spark))
    openings.batch_postings(clean_raw, read_table(spark, folder, "staging_jobs")).write.parquet(f"{run}/postings")
    postings = spark.read.parquet(f"{run}/postings")
    postings.where("NOT staged").select("snapshot_date", "job_hash").write.parquet(f"{run}/missing")
    return openings.reconcile(raw, postings)


# Staging and intermediate models.

def stg_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_jobs


def stg_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_companies


def stg_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_locations


def stg_skills(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).stg_skills


def int_deduplicate_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).jobs


def int_skills_exploded(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).int_skills_exploded


# Star schema.

def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_company


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_location


def dim_skill(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_skill


def dim_salary(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_salary


def fact_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_jobs


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).star


# Marts.

def mart_skill_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_skill_trends


def mart_salary_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_salary_trends


def mart_location_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_location_trends


def mart_company_hiring(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_company_hiring


def experience_brackets(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).experience_brackets


def mart_experience_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).mart_experience_trends


# Reports.

def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_skills(_wh(spark, folder).mart_skill_trends, 15)


def top_skills_brief(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_skills_brief(_wh(spark, folder).mart_skill_trends, 10)


def skill_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.skill_mom_growth(_wh(spark, folder).mart_skill_trends)


def fastest_growing_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fastest_growing_skills(_wh(spark, folder).mart_skill_trends, 10)


def salary_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_benchmark(_wh(spark, folder).dim_salary)


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_ranking(_wh(spark, folder).mart_location_trends)


def company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_ranking(_wh(spark, folder).mart_company_hiring, 20)


def salary_by_role_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_by_role_city(_wh(spark, folder).mart_salary_trends)


def remote_split(spark: SparkSession, folder: str) -> DataFrame:
    return reports.remote_split(_wh(spark, folder).mart_location_trends)


def experience_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.experience_distribution(_wh(spark, folder).experience_groups)


def entry_level_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.entry_level_share(_wh(spark, folder).experience_groups)


def city_remote_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_remote_share(_wh(spark, folder).mart_location_trends)


def skill_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.skill_active_days(_wh(spark, folder).mart_skill_trends)


def city_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_active_days(_wh(spark, folder).mart_location_trends)


def average_salary_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_salary_all(_wh(spark, folder).dim_salary)


# KPI measures.

def kpi_total_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_total_jobs(_wh(spark, folder).fact_jobs)


def kpi_remote_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_remote_ratio(_wh(spark, folder).star)


def kpi_job_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_job_growth(_wh(spark, folder).star)


def kpi_skill_growth(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return measures.kpi_skill_growth(wh.mart_skill_trends, (), wh.calendar_start, wh.calendar_end)


def kpi_median_salary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_median_salary(_wh(spark, folder).dim_salary)


def kpi_highest_salary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_highest_salary(_wh(spark, folder).dim_salary)


def kpi_entry_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_entry_ratio(_wh(spark, folder).experience_groups)


def kpi_top_company(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_top_company(_wh(spark, folder).mart_company_hiring)


def kpi_top_skill(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_top_skill(_wh(spark, folder).mart_skill_trends)


def kpi_top_city(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_top_city(_wh(spark, folder).mart_location_trends)


def kpi_fastest_skill(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_fastest_skill(_wh(spark, folder).mart_skill_trends)


# Dashboard datasets.

def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh_shared(spark, folder)
    return dashboards.executive_overview(
        measures.kpi_total_jobs(wh.fact_jobs),
        reports.average_salary_all(wh.dim_salary),
        measures.kpi_remote_ratio(wh.star),
        measures.kpi_entry_ratio(wh.experience_groups),
        measures.kpi_top_company(wh.mart_company_hiring),
        measures.kpi_top_skill(wh.mart_skill_trends),
        measures.kpi_top_city(wh.mart_location_trends),
        measures.kpi_fastest_skill(wh.mart_skill_trends),
        measures.kpi_job_growth(wh.star),
    )


def hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.hiring_trend(_wh(spark, folder).star)


def industry_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.industry_mix(_wh(spark, folder).star)


def skill_growth_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.skill_growth_heatmap(_wh(spark, folder).mart_skill_trends)


def skill_demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.skill_demand_heatmap(_wh(spark, folder).mart_skill_trends)


def category_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.category_growth_trend(_wh(spark, folder).mart_skill_trends)


def salary_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.salary_by_role(_wh(spark, folder).star)


def salary_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.salary_by_city(_wh(spark, folder).star)


def salary_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.salary_by_company(_wh(spark, folder).star)


def jobs_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.jobs_by_city(_wh(spark, folder).star)


def experience_vs_salary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.experience_vs_salary(_wh(spark, folder).experience_brackets)


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.salary_distribution(_wh(spark, folder).star)


# Pay and skills across the market.

def annual_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Each salary text in rupees per year, whatever its unit and period."""
    return pay.annual_pay(_wh(spark, folder).jobs)


def skill_pay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median yearly pay per skill and month, with its change."""
    return pay.skill_pay_trend(_wh(spark, folder).jobs)


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and triples of skills that at least 1% of postings name together."""
    return bundles.skill_bundles(_wh(spark, folder).jobs)


# Data-quality checks.

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, folder).fact_jobs)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh_shared(spark, folder)
    relations = wh.relations()
    return quality.check_unique(relations, quality.UNIQUE_CHECKS)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh_shared(spark, folder)
    dims = {"company_key": wh.dim_company, "location_key": wh.dim_location,
            "date_key": wh.dim_date, "salary_key": wh.dim_salary}
    return quality.check_relationships(wh.fact_jobs, dims)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check's failures; a status file beside the report marks the run passed or failed."""
    report = quality.quality_report(_wh_shared(spark, folder).relations())
    return publish.save_report(report, f"{_run(spark, 'quality')}/quality_report")


# Extraction from stored listing pages.

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def extract_naukri_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of the first board's pages."""
    return pages.extract_naukri_cards(_pages(spark, folder))


def extract_indeed_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of the second board's pages."""
    return pages.extract_indeed_cards(_pages(spark, folder))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of both boards as one raw batch, duplicates kept."""
    return pages.union_sources(_pages(spark, folder))


# Sinks, merges and end-to-end runs. Each run writes into a fresh folder
# inside the cluster's shared work folder.

def _run(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batches saved as daily JSON snapshots and read back."""
    path = f"{_run(spark, 'json_snapshot')}/raw"
    write_snapshot(_raw(spark, folder), path)
    return read_snapshot(spark, path, schemas.RAW_POSTING)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Staging and seed tables created at the folder when absent; staging returned."""
    return ingest.ensure_tables(spark, folder, suffix=".parquet")


def upsert_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after merging every raw batch, in day order."""
    as_of = resolve_as_of(spark)
    table = ingest.staging_table(spark, f"{_run(spark, 'upsert_staging')}",
                                 read_table(spark, folder, "staging_jobs"))
    return ingest.upsert(table, ingest.clean_batches(_raw(spark, folder), as_of))


def extract_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of all stored pages saved as the raw snapshot of each fetch day."""
    return ingest.extract_postings(spark, _pages(spark, folder),
                                   f"{_run(spark, 'extract_postings')}/raw")


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages extracted, cleaned and merged into staging by fetch day."""
    run = _run(spark, "ingest_pages")
    table = ingest.staging_table(spark, f"{run}", read_table(spark, folder, "staging_jobs"))
    return ingest.ingest_pages(spark, _pages(spark, folder), table, run, resolve_as_of(spark))


def rebuild_staging_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rebuilt from nothing by replaying every raw snapshot in day order."""
    table = ingest.staging_table(spark, f"{_run(spark, 'rebuild_staging')}")
    return ingest.rebuild_staging(spark, _raw(spark, folder), table, resolve_as_of(spark))


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 warehouse tables rewritten from staging, with their row counts."""
    return publish.publish_warehouse(_wh(spark, folder), Releases(spark, _run(spark, "publish")))


def published_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types, rows and nulls of every published table, opened by its plain name."""
    publish_warehouse(spark, folder)
    return publish.catalog(spark)


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot, clean, upsert, publish and check; row counts per stage."""
    run = _run(spark, "nightly")
    table = ingest.staging_table(spark, f"{run}", read_table(spark, folder, "staging_jobs"))
    return nightly.nightly_run(spark, _raw(spark, folder), table, run, resolve_as_of(spark))


def rehash_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging moved to today's content keys, postings held twice merged."""
    table = ingest.staging_table(spark, f"{_run(spark, 'rehash_staging')}",
                                 read_table(spark, folder, "staging_jobs"))
    return ingest.rehash_staging(table)


def refresh_star(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema renewed after merging every raw batch, with each table's changes."""
    run = _run(spark, "refresh_star")
    as_of = resolve_as_of(spark)
    table = ingest.staging_table(spark, f"{run}", read_table(spark, folder, "staging_jobs"))
    return refresh.refresh_star(table, ingest.clean_batches(_raw(spark, folder), as_of), as_of)


def posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each posting over the raw batches, with the days it was valid."""
    return history.posting_versions(ingest.clean_batches(_raw(spark, folder), resolve_as_of(spark)))


def vacancy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting of the raw batches with the vacancy it advertises."""
    return vacancies.vacancy_groups(rebuild_staging_from_snapshots(spark, folder))
