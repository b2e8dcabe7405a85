"""Text normalisation for labels typed by people (types, regions, lists)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def normalize_label(x: Column | str) -> Column:
    """Trim, collapse runs of white space to one space and lower-case (Unicode aware)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", ""))


def split_list(x: Column | str, lower: bool = False) -> Column:
    """Comma list to its distinct, trimmed, non-empty items."""
    c = F.col(x) if isinstance(x, str) else x
    items = F.transform(F.split(c, ","), lambda s: F.lower(F.trim(s)) if lower else F.trim(s))
    return F.array_distinct(F.filter(items, lambda s: s != ""))
