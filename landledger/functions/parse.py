"""Cleaning of text typed into form sheets: numbers, calendar dates, text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a cell: ASCII space and controls plus
# the Unicode spaces a browser treats as blank.
_WS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# Longest leading decimal number: optional sign, digits with an optional
# point (or a point and digits), optional exponent.
_LEADING_NUMBER = r"^" + _WS + r"*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def clean_text(col: Column) -> Column:
    """Trim white space at both ends; an empty result becomes NULL."""
    trimmed = F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed != "", trimmed)


def parse_number(col: Column) -> Column:
    """Read a typed number the way the form script does.

    Every comma is removed, then the longest leading decimal number is read;
    an absent, blank or non-numeric cell gives 0. The result is
    decimal(38,10), to be rounded by the caller.
    """
    digits = F.regexp_extract(F.regexp_replace(col, ",", ""), _LEADING_NUMBER, 1)
    # Longer fractions are cut, not rounded: the caller rounds once.
    digits = F.regexp_replace(digits, r"(\.\d{10})\d+$", "$1")
    value = F.when(digits != "", digits).try_cast("decimal(38,10)")
    return F.coalesce(value, F.lit(0).cast("decimal(38,10)"))


def parse_amount(col: Column) -> Column:
    """A money cell: parse_number rounded half away from zero to 2 places."""
    return F.round(parse_number(col), 2).try_cast("decimal(12,2)")


def parse_percent(col: Column) -> Column:
    return F.round(parse_number(col), 2).try_cast("decimal(5,2)")


def parse_count(col: Column) -> Column:
    """An integer cell: parse_number with its fraction dropped."""
    return parse_number(col).try_cast("int")


def parse_calendar_date(col: Column) -> Column:
    """A typed calendar date, taken as written (no time-zone shift).

    Accepts YYYY-MM-DD (optionally followed by a time), MM/DD/YYYY and
    DD Mon YYYY; impossible dates, other forms and blanks give NULL.
    """
    text = clean_text(col)
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{1,2}:\d{2}.*)?$"),
                 F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
                F.try_to_date(text, "M/d/yyyy"))
    named = F.when(text.rlike(r"^\d{1,2} [A-Za-z]{3} \d{4}$"),
                   F.try_to_date(text, "d MMM yyyy"))
    return F.coalesce(iso, us, named)
