"""Open postings per city and day, and the staging table held against its batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.dates import parse_scraped_at


def open_postings(clean: DataFrame, last_day: dt.date | None, day_col: str = "snapshot_date") -> DataFrame:
    """Postings that opened, closed and were open, per city and day.

    A posting is open from its first to its last batch day, and closes on the
    day after unless that was ``last_day``, the day of the last batch of all.
    Postings collapse to openings and closings per city and day first; the
    days between two of those are filled in from the running total.
    """
    spans = clean.groupBy("job_hash").agg(F.min("location").alias("city"), F.min(day_col).alias("first"), F.max(day_col).alias("last"))
    last_day = F.lit(last_day).cast("date")
    events = spans.select("city", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("event"))
    events = events.select("city", "event.*").where(F.col("day") <= last_day)
    daily = events.groupBy("city", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    by_day = Window.partitionBy("city").orderBy("day")
    daily = daily.withColumns({
        "open_total": F.sum(F.col("opened") - F.col("closed")).over(by_day),
        "until": F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)})
    days = F.when(F.col("open_total") > 0, F.sequence("day", "until")).otherwise(F.array("day"))
    filled = daily.withColumns({"event_day": F.col("day"), "day": F.explode(days)})
    on_event = F.col("day") == F.col("event_day")
    return filled.select("city", "day", F.when(on_event, F.col("opened")).otherwise(0).alias("opened"),
                         F.when(on_event, F.col("closed")).otherwise(0).alias("closed"), "open_total")


def batch_postings(clean: DataFrame, staging: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Each batch day's postings, whether they are ``staged``, and whether staging is ``outdated``."""
    seen = clean.groupBy(day_col, "job_hash").agg(F.max(parse_scraped_at(F.col("scraped_at"))).alias("seen_at"))
    held = staging.select("job_hash", F.col("scraped_at").alias("held_at"), F.lit(True).alias("staged"))
    staged = F.coalesce("staged", F.lit(False))
    newer = F.col("seen_at").isNotNull() & (F.col("held_at").isNull() | (F.col("seen_at") > F.col("held_at")))
    return seen.join(held, "job_hash", "left").select(day_col, "job_hash", staged.alias("staged"), (staged & newer).alias("outdated"))


def reconcile(raw: DataFrame, postings: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Postings, staged, missing and outdated ones per batch day of ``raw``; ``postings`` as from ``batch_postings``."""
    days = raw.select(day_col).distinct()
    counts = postings.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("staged").alias("staged"),
        F.count_if(~F.col("staged")).alias("missing"), F.count_if("outdated").alias("outdated"))
    return days.join(counts, day_col, "left").na.fill(0)
