"""Scale-safe building blocks for ranks, medians and month-over-month growth.

None of these moves an unbounded group into one task:

* ``rank_by_count`` ranks rows by a count through a histogram of the
  count values. Counts that sum to N take at most sqrt(2N) distinct values,
  so the ordered window runs over a small table however skewed the groups.
* ``exact_median`` and ``median_positions`` work on a (group, value)
  histogram, pre-aggregated map-side, so a hot group contributes one row
  per distinct value; other statistics of the same values (sum, count,
  extremes) are read off the same histogram, in the same pass.
* ``calendar_growth`` compares each month with the calendar month before it
  through one aggregation of the monthly table, never a window over postings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(df: DataFrame, value_col: str, rank_col: str,
                  partition_cols=()) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same partition with a larger value.

    Ties share a rank and the next rank leaves a gap, as SQL RANK() with
    ORDER BY value DESC. The window runs over the histogram of values.
    """
    keys = list(partition_cols)
    hist = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(*keys).orderBy(F.col(value_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(*keys, value_col,
                       (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1)
                       .cast("bigint").alias(rank_col))
    on = reduce(lambda a, b: a & b, [F.col(f"_d.{c}").eqNullSafe(F.col(f"_h.{c}"))
                                     for c in keys + [value_col]])
    # The histogram is broadcast: counts summing to N take at most sqrt(2N)
    # distinct values per partition, so its size is bounded. A shuffle join
    # would instead send every row with the most common count (typically 1)
    # to one task.
    joined = df.alias("_d").join(F.broadcast(hist.alias("_h")), on, "inner")
    return joined.select("_d.*", F.col(f"_h.{rank_col}"))


def median_positions(hist: DataFrame, value_col: str, count_col: str,
                     group_cols=()) -> DataFrame:
    """Add running and total counts to a (group, value, count) histogram.

    Rows with a null value count zero, so a group's positions run over its
    non-null values only. Both windows share one partitioning by group.
    """
    keys = list(group_cols)
    counted = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(F.lit(0))
    upto = (Window.partitionBy(*keys).orderBy(F.col(value_col).asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    total = Window.partitionBy(*keys)
    return (hist.withColumn("_cum", F.sum(counted).over(upto))
            .withColumn("_tot", F.sum(counted).over(total)))


def median_from_positions(value_col: str, count_col: str) -> Column:
    """Aggregate over ``median_positions`` rows: mean of the two middle values.

    Null when the group has no non-null value. For decimals the result is
    an exact decimal, so callers can round it without float error.
    """
    value, n, cum, tot = F.col(value_col), F.col(count_col), F.col("_cum"), F.col("_tot")
    first = cum - n + 1
    lo = F.floor((tot + 1) / 2)
    hi = F.floor(tot / 2) + 1
    present = value.isNotNull()
    lo_value = F.max(F.when(present & (first <= lo) & (cum >= lo), value))
    hi_value = F.max(F.when(present & (first <= hi) & (cum >= hi), value))
    return (lo_value + hi_value) / 2


def exact_median(df: DataFrame, value_col: str, group_cols=(), out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values).

    Null values are ignored; groups with no value are absent from the result.
    Works on the (group, value) histogram, pre-aggregated map-side.
    """
    keys = list(group_cols)
    hist = (df.filter(F.col(value_col).isNotNull())
            .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n")))
    return (median_positions(hist, value_col, "_n", keys).groupBy(*keys)
            .agg(median_from_positions(value_col, "_n").alias(out_col)))


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def calendar_growth(monthly: DataFrame, value_col: str, prev_col: str,
                    group_cols=()) -> DataFrame:
    """Growth of ``value_col`` against the previous calendar month, per group.

    ``monthly`` has group_cols, year, month and a positive ``value_col``.
    Output: one row per month with a value or a previous value, up to the
    group's last month with a value; a missing month counts as 0 and the
    ratio is 0 when the previous month is 0.
    """
    keys = list(group_cols)
    start = month_start(F.col("year"), F.col("month"))
    # Each month's value is emitted twice: as its own value and as the
    # previous value of the next month. One aggregation on (group, month)
    # then lines every month up with the month before it, which is a full
    # outer self-join of the monthly table done in a single pass.
    both_roles = F.explode(F.array(
        F.struct(start.alias("_m"), F.col(value_col).cast("bigint").alias("_v"),
                 F.lit(None).cast("bigint").alias("_p")),
        F.struct(F.add_months(start, 1).alias("_m"), F.lit(None).cast("bigint").alias("_v"),
                 F.col(value_col).cast("bigint").alias("_p"))))
    emitted = monthly.select(*keys, both_roles.alias("_r")).select(*keys, "_r.*")
    both = emitted.groupBy(*keys, "_m").agg(F.max("_v").alias("_v"), F.max("_p").alias("_p"))
    # Months per group are few, so this window runs over a small table.
    last_active = F.max(F.when(F.col("_v").isNotNull(), F.col("_m"))).over(Window.partitionBy(*keys))
    bounded = both.withColumn("_last", last_active).filter(F.col("_m") <= F.col("_last"))
    value = F.coalesce(F.col("_v"), F.lit(0)).cast("bigint")
    previous = F.coalesce(F.col("_p"), F.lit(0)).cast("bigint")
    ratio = F.when(previous == 0, F.lit(0.0)).otherwise((value - previous) / previous)
    return bounded.select(
        *keys,
        F.year("_m").alias("year"),
        F.month("_m").alias("month"),
        value.alias(value_col),
        previous.alias(prev_col),
        ratio.cast("double").alias("growth_ratio"),
    )
