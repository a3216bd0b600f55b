"""Skill lists: tag normalisation, description search and categories."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.text import WHITESPACE_RUN, clean_text

WORD_CHAR = r"[\p{L}\p{N}_]"


def normalize_skills(col: Column) -> Column:
    """Split at runs of commas and semicolons; clean, lower-case, dedupe, sort, join."""
    pieces = F.split(F.coalesce(col, F.lit("")), "[,;]+")
    cleaned = F.transform(pieces, lambda p: F.lower(clean_text(p)))
    kept = F.filter(cleaned, lambda p: p != "")
    return F.array_join(F.array_sort(F.array_distinct(kept)), ", ")


def description_skill_pattern(vocabulary=rules.DESCRIPTION_SKILLS) -> str:
    """One regex finding whole-word occurrences of any vocabulary term.

    Longer terms are tried first so that a term that prefixes another
    (java, javascript) cannot hide the longer whole-word match.
    """
    terms = sorted(set(vocabulary), key=lambda t: (-len(t), t))
    alternation = "|".join(re.escape(t) for t in terms)
    return f"(?<!{WORD_CHAR})({alternation})(?!{WORD_CHAR})"


def infer_skills(description: Column, vocabulary=rules.DESCRIPTION_SKILLS,
                 is_clean: bool = False) -> Column:
    """Vocabulary terms found as whole words in the cleaned, lower-cased description.

    Pass ``is_clean=True`` when the description is already cleaned; cleaning
    is idempotent, so this only saves the work.
    """
    text = F.lower(description if is_clean else clean_text(description))
    found = F.regexp_extract_all(text, F.lit(description_skill_pattern(vocabulary)), 1)
    return F.array_join(F.array_sort(F.array_distinct(found)), ", ")


def skills_with_fallback(skills: Column, description: Column,
                         vocabulary=rules.DESCRIPTION_SKILLS, is_clean: bool = False) -> Column:
    """Normalised tags, or the description's vocabulary terms when there are none."""
    tags = normalize_skills(skills)
    return F.when(tags != "", tags).otherwise(infer_skills(description, vocabulary, is_clean))


def skills_from_tags_or_text(tags: Column, clean_description: Column,
                             vocabulary=rules.DESCRIPTION_SKILLS) -> Column:
    """As ``skills_with_fallback`` for already normalised tags and a cleaned description."""
    return F.when(tags != "", tags).otherwise(infer_skills(clean_description, vocabulary, True))


def split_skill_list(col: Column) -> Column:
    """Warehouse split of a stored list: commas only, ASCII-space trim, lower case.

    Empty pieces are dropped and repeats removed; a null or blank list gives
    an empty array.
    """
    pieces = F.split(F.coalesce(col, F.lit("")), ",")
    names = F.transform(pieces, lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(names, lambda p: p != ""))


def skill_category(name: Column, categories=rules.SKILL_CATEGORIES) -> Column:
    """Category by exact lower-case membership; anything else is General."""
    expr = None
    for category, members in categories:
        cond = name.isin(list(members))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(F.lit(rules.DEFAULT_SKILL_CATEGORY))


__all__ = [
    "WHITESPACE_RUN", "normalize_skills", "infer_skills", "skills_with_fallback",
    "split_skill_list", "skill_category", "description_skill_pattern",
]
