"""Listing history of posting keys across daily batches."""

import datetime as dt
from collections import defaultdict

from hirescope.operators.cleaning import transform_postings
from hirescope.operators.history import posting_history
from hirescope.sources.tables import read_table

D = dt.date


def test_history_on_hand_made_batches(spark):
    rows = [
        ("a", D(2026, 7, 1), "10-20"),
        ("a", D(2026, 7, 1), "10-20"),   # identical card twice in one batch
        ("a", D(2026, 7, 3), "12-22"),   # seen again two days later with new pay
        ("b", D(2026, 7, 2), "Not Disclosed"),
        (None, D(2026, 7, 2), "x"),      # a null key forms its own group
        (None, D(2026, 7, 5), "x"),
    ]
    df = spark.createDataFrame(rows, "job_hash string, snapshot_date date, salary_raw string")
    out = {r.job_hash: r for r in posting_history(df).collect()}
    a = out["a"]
    assert (a.first_seen, a.last_seen, a.days_listed) == (D(2026, 7, 1), D(2026, 7, 3), 3)
    assert (a.batches_seen, a.sightings, a.salary_texts, a.reposted, a.pay_changed) == (2, 3, 2, True, True)
    b = out["b"]
    assert (b.days_listed, b.batches_seen, b.sightings, b.reposted, b.pay_changed) == (1, 1, 1, False, False)
    n = out[None]
    assert (n.days_listed, n.batches_seen, n.salary_texts, n.pay_changed) == (4, 2, 1, False)


def test_history_equals_brute_force_over_odd_rows(spark, odd):
    clean = transform_postings(read_table(spark, odd, "raw_postings"), "2027-02-01",
                               keep=("snapshot_date",))
    seen = defaultdict(list)
    for r in clean.select("job_hash", "snapshot_date", "salary_raw").collect():
        seen[r.job_hash].append((r.snapshot_date, r.salary_raw))
    out = {r.job_hash: r for r in posting_history(clean).collect()}
    assert set(out) == set(seen)
    for key, sightings in seen.items():
        days = {d for d, _ in sightings}
        r = out[key]
        assert r.first_seen == min(days) and r.last_seen == max(days)
        assert r.days_listed == (max(days) - min(days)).days + 1
        assert r.batches_seen == len(days)
        assert r.sightings == len(sightings)
        assert r.salary_texts == len({s for _, s in sightings if s is not None})
