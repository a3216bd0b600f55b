"""Experience text to a (minimum, maximum) range of years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import clean_text

HYPHEN = "-"
HYPHEN_OR_EN_DASH = "-–"


def _patterns(dashes: str) -> tuple[str, str, str]:
    dash_class = "[" + dashes.replace("-", r"\-") + "]"
    return (
        rf"([0-9]+) *{dash_class} *([0-9]+)",
        r"([0-9]+) *\+",
        r"([0-9]+)",
    )


def parse_experience(col: Column, dashes: str = HYPHEN, is_clean: bool = False) -> tuple[Column, Column]:
    """Return (min_years, max_years) columns for an experience text.

    The text is cleaned first. The first "a-b" range wins; else "a+" gives
    (a, a + 5); else the first number gives (a, a); else both are null.
    ``dashes`` lists the characters accepted as the range dash. Numbers that
    do not fit a 32-bit integer give null. ``is_clean`` skips the cleaning of
    an already cleaned text.
    """
    text = col if is_clean else clean_text(col)
    range_pat, plus_pat, num_pat = _patterns(dashes)

    def as_int(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).try_cast("int")

    has_range = text.rlike(range_pat)
    has_plus = text.rlike(plus_pat)
    plus_min = as_int(plus_pat, 1)
    low = (F.when(has_range, as_int(range_pat, 1))
           .when(has_plus, plus_min)
           .otherwise(as_int(num_pat, 1)))
    high = (F.when(has_range, as_int(range_pat, 2))
            .when(has_plus, F.try_add(plus_min, F.lit(rules.OPEN_RANGE_YEARS)))
            .otherwise(as_int(num_pat, 1)))
    return low, high


def experience_bracket(min_years: Column) -> tuple[Column, Column]:
    """Return (bracket label, sort order) for a minimum number of years."""
    label = F.when(min_years.isNull(), F.lit(rules.UNSPECIFIED_BRACKET[0]))
    order = F.when(min_years.isNull(), F.lit(rules.UNSPECIFIED_BRACKET[1]))
    for upper, name, sort_order in rules.EXPERIENCE_BRACKETS:
        label = label.when(min_years <= upper, F.lit(name))
        order = order.when(min_years <= upper, F.lit(sort_order))
    return (label.otherwise(F.lit(rules.TOP_BRACKET[0])),
            order.otherwise(F.lit(rules.TOP_BRACKET[1])))
