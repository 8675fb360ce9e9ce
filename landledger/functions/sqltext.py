"""Snippets for the DuckDB statements that state what some jobs return.

DuckDB divides decimals as doubles, so percentages are rounded in integer
hundredths here to stay exact.
"""

from __future__ import annotations


def sql_percent(part: str, whole: str) -> str:
    """round(part / whole * 100, 2) half away from zero, as decimal(12,2)."""
    p = f"CAST(({part}) * 100 AS HUGEINT)"
    w = f"CAST(({whole}) * 100 AS HUGEINT)"
    mag = f"((abs({p}) * 20000 + abs({w})) // (2 * abs({w})))"
    signed = f"(CASE WHEN ({p} < 0) <> ({w} < 0) THEN -{mag} ELSE {mag} END)"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))"


def sql_positive_percent(part: str, whole: str) -> str:
    return (f"(CASE WHEN ({whole}) > 0 THEN {sql_percent(part, whole)} "
            f"ELSE CAST(0 AS DECIMAL(12,2)) END)")


def sql_nonzero_percent(part: str, whole: str) -> str:
    return f"(CASE WHEN ({whole}) <> 0 THEN {sql_percent(part, whole)} END)"


def sql_indian_digits(digits: str) -> str:
    """Group a string of digits Indian style: last three, then twos."""
    head = f"left({digits}, length({digits}) - 3)"
    grouped = f"reverse(rtrim(regexp_replace(reverse({head}), '(\\d\\d)', '\\1,', 'g'), ','))"
    return (f"(CASE WHEN length({digits}) <= 3 THEN {digits} "
            f"ELSE {grouped} || ',' || right({digits}, 3) END)")


def sql_indian_amount(value: str) -> str:
    cents = f"CAST(round({value} * 100, 0) AS HUGEINT)"
    integer = f"CAST(abs({cents}) // 100 AS VARCHAR)"
    fraction = f"lpad(CAST(abs({cents}) % 100 AS VARCHAR), 2, '0')"
    return (f"(CASE WHEN {value} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {cents} < 0 THEN '-' ELSE '' END) || {sql_indian_digits(integer)}"
            f" || '.' || {fraction} END)")
