"""Daily quality of the raw posting batches, before they are merged.

Per batch day: how many cards arrived, how many the broken-row filter drops,
how many repeat another card of the same batch exactly, how many were
scraped on an earlier day than the batch (late arrivals), how many carry a
scrape time or posting day that cannot be read, and how many distinct
postings the batch holds after cleaning.

The plan is two aggregations. The first groups the batch by day and a
SHA-256 digest of the whole card, so exact repeats collapse map-side and
only a fixed-width digest, not the card text, crosses the shuffle; the
second folds those groups into one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.city import normalize_city
from hirescope.functions.dates import parse_day, parse_scraped_at
from hirescope.functions.keys import job_hash
from hirescope.functions.text import clean_text
from hirescope.operators.cleaning import REQUIRED_RAW_FIELDS, posted_date_text
from hirescope.schemas import RAW_TEXT_COLUMNS


def batch_quality(raw: DataFrame, as_of_day: str, day_col: str = "snapshot_date") -> DataFrame:
    """One row per batch day with card counts by kind of defect; see the module notes.

    ``as_of_day`` (yyyy-MM-dd) is the posting day given to cards without
    one, as in cleaning, so ``postings`` counts the keys the merge would see.
    """
    kept = None
    for c in REQUIRED_RAW_FIELDS:
        ok = F.col(c).isNotNull() & (F.length(F.col(c)) > 0)
        kept = ok if kept is None else kept & ok
    scraped = parse_scraped_at(F.col("scraped_at"))
    posted = F.col("posted_date")
    posted_given = posted.isNotNull() & (posted != "")
    key = F.when(kept, job_hash(clean_text(F.col("job_title")), clean_text(F.col("company_name")),
                                normalize_city(F.col("location")),
                                posted_date_text(posted, as_of_day)))
    # The digest stands for the whole card: to_json writes every non-null
    # field under its name, so two cards share it only when they are equal.
    card = F.sha2(F.to_json(F.struct(*RAW_TEXT_COLUMNS)), 256)
    cards = raw.select(
        F.col(day_col).alias("snapshot_date"),
        card.alias("_card"),
        (~kept).alias("_broken"),
        (scraped.cast("date") < F.col(day_col)).alias("_late"),
        scraped.isNull().alias("_bad_scraped"),
        (posted_given & parse_day(posted).isNull()).alias("_bad_posted"),
        key.alias("_key"),
    )
    # Equal cards have equal flags and keys, so grouping by them as well
    # as the digest does not split any group.
    distinct_cards = cards.groupBy("snapshot_date", "_card", "_broken", "_late", "_bad_scraped",
                                   "_bad_posted", "_key").agg(F.count(F.lit(1)).alias("_n"))

    def rows_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    return distinct_cards.groupBy("snapshot_date").agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        rows_where("_broken").alias("broken_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        rows_where("_late").alias("late_rows"),
        rows_where("_bad_scraped").alias("unparsed_scraped_at"),
        rows_where("_bad_posted").alias("unparsed_posted_date"),
        F.count_distinct(F.col("_key")).cast("bigint").alias("postings"),
    )
