"""Deduplication of staging rows: latest scrape time, then the smallest id."""

import datetime as dt

from hirescope.operators.models import JOB_COLUMNS, int_deduplicate_jobs

T = dt.datetime


def stg_row(job_hash, staging_id, scraped_at, title="t"):
    values = dict(staging_id=staging_id, job_hash=job_hash, job_title=title, company_name="c",
                  city="pune", salary_raw="Not Disclosed", experience_raw="", skills_raw="sql",
                  job_description="d", source="Naukri", posted_date=dt.date(2026, 1, 1),
                  scraped_at=scraped_at)
    return tuple(values[c] for c in JOB_COLUMNS)


SCHEMA = ("staging_id bigint, job_hash string, job_title string, company_name string, city string, "
          "salary_raw string, experience_raw string, skills_raw string, job_description string, "
          "source string, posted_date date, scraped_at timestamp_ntz")


def test_winner_per_hash_against_brute_force(spark):
    rows = [
        stg_row("a", 5, T(2026, 1, 1, 10)), stg_row("a", 3, T(2026, 1, 1, 10)),
        stg_row("a", 9, T(2026, 1, 1, 9)),
        stg_row("b", 1, None), stg_row("b", 2, T(2026, 1, 1, 8)),          # a missing time loses
        stg_row(None, 7, T(2026, 1, 1, 1)), stg_row(None, 8, T(2026, 1, 1, 2)),  # null hashes: one group
        stg_row("d", None, T(2026, 1, 1, 5)), stg_row("d", 4, T(2026, 1, 1, 5)),  # a missing id loses
        stg_row("e", 6, None),
    ]
    # One hash holding many rows, all scraped at the same time.
    rows += [stg_row("c", i, T(2026, 1, 2), title=f"t{i}") for i in range(149, 99, -1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.job_hash: r for r in int_deduplicate_jobs(df).collect()}

    def key(r):
        ts, sid = r[JOB_COLUMNS.index("scraped_at")], r[JOB_COLUMNS.index("staging_id")]
        return (ts is None, -(ts - T(1970, 1, 1)).total_seconds() if ts else 0, sid is None, sid or 0)

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    assert set(got) == set(groups)
    for h, members in groups.items():
        assert tuple(got[h]) == min(members, key=key), h
    assert [got[h].staging_id for h in ("a", "b", "d", "c", None)] == [3, 2, 4, 100, 8]
