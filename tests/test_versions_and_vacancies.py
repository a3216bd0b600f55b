"""Posting versions, re-keyed staging, the star refresh and vacancy groups on hand-worked rows."""

import datetime as dt

from hirescope import jobs, schemas
from hirescope.operators.history import posting_versions
from hirescope.plans import ingest
from hirescope.plans.refresh import refresh_star
from hirescope.session import new_run_folder, resolve_as_of


def day(n):
    return dt.date(2026, 7, n)


def raw_row(batch, salary="1-2 LPA", company="Acme", title="Analyst", time="09:00:00"):
    return dict(job_id="1", job_title=title, company_name=company, location="Pune", salary=salary, experience_required="2-5 Yrs",
                job_description="Reports", skills="sql", job_type="", posted_date="2026-07-01", source="Naukri",
                scraped_at=f"2026-07-{batch:02d} {time}", snapshot_date=day(batch))


def batches(spark, *rows):
    return ingest.clean_batches(spark.createDataFrame(list(rows), schemas.RAW_POSTING), resolve_as_of(spark))


def test_versions_follow_changes_only(spark):
    clean = batches(spark, raw_row(1), raw_row(1), raw_row(2), raw_row(4, "3-4 LPA"), raw_row(4, "9 LPA", time="08:00:00"),
                    raw_row(5, "3-4 LPA"), raw_row(6), raw_row(7, title="ANALYST"), raw_row(3, company="Other"))
    got = sorted((r.company, r.version, r.title, r.salary_raw, r.valid_from, r.valid_to) for r in posting_versions(clean).collect())
    assert got == [
        ("Acme", 1, "Analyst", "1-2 LPA", day(1), day(4)), ("Acme", 2, "Analyst", "3-4 LPA", day(4), day(6)),
        ("Acme", 3, "Analyst", "1-2 LPA", day(6), day(7)), ("Acme", 4, "ANALYST", "1-2 LPA", day(7), None),
        ("Other", 1, "Analyst", "1-2 LPA", day(3), None)]
    assert posting_versions(clean.limit(0)).count() == 0


def test_latest_versions_equal_the_rebuilt_table(spark, odd):
    latest = jobs.posting_versions(spark, odd).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    rebuilt = jobs.rebuild_staging_from_snapshots(spark, odd).select(*latest.columns)
    assert latest.count() == rebuilt.count() > 0
    assert latest.exceptAll(rebuilt).isEmpty()


def staged(spark, *rows):
    return spark.createDataFrame([(i, key, title, "Acme", "pune", "", "", "", text, "Naukri", posted, scraped)
                                  for i, key, title, text, posted, scraped in rows], schemas.STAGING)


def test_refresh_reports_changes_once(spark):
    run = new_run_folder(spark, "test_refresh")
    key = batches(spark, raw_row(1)).first().job_hash
    table = ingest.staging_table(spark, f"{run}/staging", staged(spark, (1, key, "Analyst", "", day(1), None), (2, "b", "Clerk", "", day(2), None)))
    clean = batches(spark, raw_row(3), raw_row(3, company="Other"))

    def report():
        changed = refresh_star(table, clean, resolve_as_of(spark))
        return {r.table_name: (r.rows_before, r.inserted, r.updated, r.deleted, r.rows_after) for r in changed.collect()}

    first = report()
    assert first["dim_company"] == (1, 1, 0, 0, 2)
    assert first["fact_jobs"] == (2, 1, 1, 0, 3)
    assert first["dim_location"] == (1, 0, 0, 0, 1)
    assert first["dim_skill"] == (0, 1, 0, 0, 1)
    assert all(before == after and not (new or other or gone) for before, new, other, gone, after in report().values())
