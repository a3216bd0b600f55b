"""Whitespace normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, plus the information
# separators U+001C-U+001F, which Python-style text cleaning also treats as space.
WHITESPACE_CLASS = (
    r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# The same characters listed one by one, for a plain character mapping.
WHITESPACE_CHARS = "".join(
    chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def clean_text(col: Column) -> Column:
    """Null becomes ''; each whitespace run becomes one space; ends are trimmed.

    Every whitespace character is first mapped to a space by ``translate``,
    a per-character table lookup, so the only regular expression left looks
    for runs of two or more spaces. On prose this is about twice as fast as
    replacing every run of the Unicode class, where each single space
    between words is a match to rewrite.
    """
    spaced = F.translate(F.coalesce(col, F.lit("")), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.trim(F.regexp_replace(spaced, " {2,}", " "))


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind; null stays null."""
    return F.regexp_replace(col, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")




def is_blank(col: Column) -> Column:
    """True when the value is null or only ASCII spaces."""
    return col.isNull() | (F.trim(col) == "")
