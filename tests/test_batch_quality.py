"""Daily batch quality against counts made by hand and by brute force."""

import datetime as dt
from collections import Counter, defaultdict

from hirescope.operators.batch_quality import batch_quality
from hirescope.schemas import RAW_POSTING
from hirescope.sources.tables import read_table

D1, D2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)


def card(title="Data Analyst", company="Acme", location="Pune", posted="2026-07-01",
         scraped="2026-07-01T08:00:00", day=D1, job_id="1"):
    return (job_id, title, company, location, None, None, None, None, None, posted, "Naukri",
            scraped, day)


def test_counts_on_hand_made_batches(spark):
    rows = [
        card(),
        card(),                                           # exact repeat
        card(job_id="2"),                                 # same posting, another card
        card(title=""),                                   # broken
        card(title="Data  Analyst", scraped="2026-06-28 10:00:00"),  # late; same posting key
        card(posted="Just posted", scraped=""),           # unreadable day and time
        card(posted="31/07/2026", scraped="2026-07-01T08:00:00.5", day=D2),  # late by a day
        card(posted=None, scraped=None, day=D2),          # missing day: the run day
    ]
    df = spark.createDataFrame(rows, RAW_POSTING)
    out = {r.snapshot_date: r for r in batch_quality(df, "2027-02-01").collect()}
    a, b = out[D1], out[D2]
    assert (a.raw_rows, a.broken_rows, a.repeated_rows, a.late_rows) == (6, 1, 1, 1)
    assert (a.unparsed_scraped_at, a.unparsed_posted_date, a.postings) == (1, 1, 2)
    assert (b.raw_rows, b.broken_rows, b.repeated_rows, b.late_rows) == (2, 0, 0, 1)
    assert (b.unparsed_scraped_at, b.unparsed_posted_date, b.postings) == (1, 1, 2)


def test_raw_and_repeated_rows_equal_brute_force(spark, odd):
    raw = read_table(spark, odd, "raw_postings")
    per_day = defaultdict(Counter)
    for r in raw.collect():
        per_day[r.snapshot_date][tuple(r)] += 1
    out = {r.snapshot_date: r for r in batch_quality(raw, "2027-02-01").collect()}
    assert set(out) == set(per_day)
    for day, cards in per_day.items():
        assert out[day].raw_rows == sum(cards.values())
        assert out[day].repeated_rows == sum(cards.values()) - len(cards)
