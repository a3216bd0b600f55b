"""Pay, skill bundles, open postings and the staging audit on hand-worked rows."""

import datetime as dt

import pytest

from hirescope.operators import bundles, openings, pay
from hirescope.plans import ingest


def day(n):
    return dt.date(2026, 7, n)


def test_annual_pay(spark):
    expected = {
        "4.5-6.5 LPA": (450_000, 650_000), "₹ 4,00,000 – 6,00,000 a year": (400_000, 600_000),
        "₹50,000 a month": (600_000, 600_000), "Not Disclosed": (None, None), "": (None, None),
        "9 to 3 Lacs P.A. (5 rounds)": (300_000, 900_000), "1 LAKH per MONTH": (1_200_000, 1_200_000)}
    jobs = spark.createDataFrame([(x,) for x in [*expected, "", None]], "salary_raw string")
    rows = pay.annual_pay(jobs).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.min_annual, row.max_annual) == pytest.approx(expected[row.salary_raw]), row.salary_raw


def test_skill_pay_trend(spark):
    jobs = spark.createDataFrame([
        (dt.date(2026, 1, 5), "100", "sql, excel"), (dt.date(2026, 1, 9), "300", "sql"),
        (dt.date(2026, 4, 1), "500", "SQL, sql"), (dt.date(2026, 3, 1), "Not Disclosed", "sql"),
        (dt.date(2026, 3, 1), "0", "sql"), (dt.date(2026, 3, 1), "900", None)],
        "posted_date date, salary_raw string, skills_raw string")
    got = {(r.skill_name, r.month): (r.paid_postings, r.median_pay, r.prev_median_pay, r.growth_rate_pct)
           for r in pay.skill_pay_trend(jobs).collect()}
    assert got == {("sql", 1): (2, 200, 0, 0), ("sql", 4): (1, 500, 200, 150), ("excel", 1): (1, 100, 0, 0)}


def test_skill_bundles(spark):
    lists = ["sql, python, excel", "python, sql", "excel", "sql, sql", "", None]
    jobs = spark.createDataFrame([(x,) for x in lists], "skills_raw string")
    got = {r.skills: (r["size"], r.postings, r.support, r.lift) for r in bundles.skill_bundles(jobs, 50).collect()}
    assert got == {"python, sql": (2, 2, 0.5, pytest.approx(0.5 / (0.5 * 0.75)))}
    assert {r.skills for r in bundles.skill_bundles(jobs).collect()} == {
        "python, sql", "excel, python", "excel, sql", "excel, python, sql"}
    assert bundles.skill_bundles(jobs.limit(0)).count() == 0


def test_open_postings(spark):
    rows = [("a", "pune", day(1)), ("a", "pune", day(1)), ("a", "pune", day(3)), ("b", "pune", day(3)),
            ("c", "delhi", day(1)), ("d", "delhi", day(4)), ("b", "pune", day(5))]
    clean = spark.createDataFrame(rows, "job_hash string, location string, snapshot_date date")
    got = sorted((r.city, r.day.day, r.opened, r.closed, r.open_total) for r in openings.open_postings(clean, day(5)).collect())
    assert got == [
        ("delhi", 1, 1, 0, 1), ("delhi", 2, 0, 1, 0), ("delhi", 4, 1, 0, 1), ("delhi", 5, 0, 1, 0),
        ("pune", 1, 1, 0, 1), ("pune", 2, 0, 0, 1), ("pune", 3, 1, 0, 2), ("pune", 4, 0, 1, 1), ("pune", 5, 0, 0, 1)]
    assert openings.open_postings(clean.limit(0), None).count() == 0


def test_reconcile_staging(spark):
    clean = spark.createDataFrame([
        ("a", "2026-07-01T10:00:00", day(1)), ("a", "2026-07-01T12:00:00", day(1)), ("b", None, day(1)),
        ("gone", "2026-07-02T10:00:00", day(2)), ("b", "2026-07-02 10:00:00", day(2))],
        "job_hash string, scraped_at string, snapshot_date date")
    staging = spark.createDataFrame([("a", dt.datetime(2026, 7, 1, 11)), ("b", None)], "job_hash string, scraped_at timestamp_ntz")
    raw = clean.select("snapshot_date").union(spark.createDataFrame([(day(3),)], "snapshot_date date"))
    postings = openings.batch_postings(clean, staging)
    got = {r[0].day: tuple(r)[1:] for r in openings.reconcile(raw, postings).collect()}
    assert got == {1: (2, 2, 0, 1), 2: (2, 1, 1, 1), 3: (0, 0, 0, 0)}
    assert [r.job_hash for r in postings.where("NOT staged").collect()] == ["gone"]


def test_company_seed_keeps_its_rows(spark, tmp_path):
    fields = "company_name string, industry string"
    path = str(tmp_path / "company_seed")
    spark.createDataFrame([("Acme", "Mining")], fields).write.parquet(path)
    candidates = spark.createDataFrame([("Acme", "Other"), ("ACME", "Other"), ("Bolt", "Energy")], fields)
    for _ in range(2):
        got = ingest.append_new_seed_rows(spark, path, candidates, "company_name").collect()
        assert sorted(map(tuple, got)) == [("ACME", "Other"), ("Acme", "Mining"), ("Bolt", "Energy")]
