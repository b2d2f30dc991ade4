"""Name and code cleaning as Column expressions.

Sources that carry no id are linked by name, so every source's names go
through the same cleaning: honour markers (``*``, ``+``) and parenthesised
notes are removed, blanks collapsed, and for the join key punctuation is
dropped and the text lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words removed by norm_name: generational suffixes.
NAME_SUFFIXES = ["jr", "sr", "ii", "iii", "iv"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_name(c) -> Column:
    """Display form: null -> '', markers and (notes) to blanks, blanks collapsed, trimmed."""
    s = F.coalesce(_col(c), F.lit(""))
    s = F.regexp_replace(s, r"[*+]", " ")
    s = F.regexp_replace(s, r"\([^)]*\)", " ")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def clean_name(c) -> Column:
    """Join key: fixed_name without '.' and "'" and lower-cased."""
    return F.lower(F.regexp_replace(fixed_name(c), r"[.']", ""))


def norm_name(c) -> Column:
    """Looser key for college names: ASCII letters/digits only, suffix words removed."""
    s = F.trim(F.lower(_col(c)))
    s = F.regexp_replace(s, r"[^a-z0-9\s]", "")
    s = F.regexp_replace(s, r"\b(" + "|".join(NAME_SUFFIXES) + r")\b", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def letter_code(c, upper: bool = False) -> Column:
    """First run of ASCII letters ('WR12' -> 'WR'); null when there is none."""
    code = F.nullif(F.regexp_extract(_col(c), r"([A-Za-z]+)", 1), F.lit(""))
    return F.upper(code) if upper else code


FANTASY_GROUPS = ["QB", "RB", "WR", "TE"]


def depth_position_group(c) -> Column:
    """Upper-case and trim; a value starting with QB/RB/WR/TE becomes that prefix."""
    s = F.upper(F.trim(_col(c)))
    expr = s
    for g in reversed(FANTASY_GROUPS):
        expr = F.when(s.startswith(g), F.lit(g)).otherwise(expr)
    return expr


def depth_rank(order_col, slot_col) -> Column:
    """Listed order when positive, else the slot's trailing number when positive, else null."""
    order = _col(order_col)
    slot_digits = F.nullif(F.regexp_extract(_col(slot_col), r"(\d+)$", 1), F.lit("")).try_cast("int")
    return (F.when(order > 0, order)
            .when(slot_digits > 0, slot_digits)
            .otherwise(F.lit(None).cast("int")))


def year_from_text(c) -> Column:
    """First four-digit group starting 19 or 20 in a text (file names)."""
    return F.nullif(F.regexp_extract(_col(c), r"((19|20)\d{2})", 1), F.lit("")).try_cast("int")
