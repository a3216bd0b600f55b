"""Salary text cleaning and parsing into rupee bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import clean_text
from hirescope.schemas import SALARY_DECIMAL


def clean_salary(col: Column) -> Column:
    """Cleaned text; blanks and sentinel wordings become 'Not Disclosed'."""
    text = clean_text(col)
    sentinel = (text == "") | F.lower(text).isin(list(rules.SALARY_SENTINELS))
    return F.when(sentinel, F.lit(rules.NOT_DISCLOSED)).otherwise(text)


def salary_bounds(salary_raw: Column) -> tuple[Column, Column, Column]:
    """Return (min, max, midpoint) as DECIMAL(18,2) for a cleaned salary text.

    Every character except ASCII digits and '-' is deleted, so decimal points,
    units and periods are ignored ('4.5-6.5 LPA' gives 45 to 65) and an
    en-dash range fuses into one number. The first part is the minimum (0 when
    missing), the second the maximum (the minimum when missing). A part that is
    empty or longer than 16 digits counts as missing. 'Not Disclosed' and ''
    give 0.
    """
    digits = F.regexp_replace(salary_raw, r"[^0-9\-]", "")

    def part(n: int) -> Column:
        p = F.split_part(digits, F.lit("-"), F.lit(n))
        ok = (F.length(p) > 0) & (F.length(p) <= rules.SALARY_MAX_DIGITS)
        return F.when(ok, p.cast(SALARY_DECIMAL))

    zero = F.lit(0).cast(SALARY_DECIMAL)
    undisclosed = salary_raw.isin(rules.NOT_DISCLOSED, "")
    low = F.when(undisclosed, zero).otherwise(F.coalesce(part(1), zero))
    high = F.when(undisclosed, zero).otherwise(F.coalesce(part(2), part(1), zero))
    mid = ((low + high) / F.lit(2)).cast(SALARY_DECIMAL)
    return low, high, mid
