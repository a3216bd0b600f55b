"""Location text to normalised city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import clean_text


def normalize_city(col: Column, city_rules=rules.CITY_RULES) -> Column:
    """Clean and lower-case the text, then apply the first matching substring rule.

    Unmatched text passes through cleaned and lower-cased; the result is never null.
    """
    text = F.lower(clean_text(col))
    result = None
    for needles, city in city_rules:
        hit = None
        for needle in needles:
            cond = text.contains(needle)
            hit = cond if hit is None else (hit | cond)
        result = F.when(hit, F.lit(city)) if result is None else result.when(hit, F.lit(city))
    return text if result is None else result.otherwise(text)


def city_state(city: Column) -> Column:
    """State of a normalised city; unknown cities get the default state."""
    expr = None
    for name, state in rules.CITY_STATES.items():
        cond = city == name
        expr = F.when(cond, state) if expr is None else expr.when(cond, state)
    return expr.otherwise(F.lit(rules.DEFAULT_STATE))


def city_country(city: Column) -> Column:
    return F.when(city == rules.REMOTE_CITY, rules.REMOTE_COUNTRY).otherwise(rules.DEFAULT_COUNTRY)


def is_remote_city(city: Column) -> Column:
    """True exactly when the city is 'remote'; null for a null city."""
    return city == rules.REMOTE_CITY
