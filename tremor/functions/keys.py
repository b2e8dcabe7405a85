"""Deterministic surrogate keys for dimensions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def surrogate_key(*cols: str | Column, names: list[str] | None = None) -> Column:
    """32 hex characters identifying a combination of values.

    The values are encoded as a JSON object that keeps NULL fields, so a NULL
    never collides with a value, values cannot shift between fields, and text
    with separators stays distinct. Callers normalise -0.0 beforehand.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    labels = names or [c if isinstance(c, str) else f"k{i}" for i, c in enumerate(cols)]
    payload = F.struct(*[c.alias(n) for c, n in zip(columns, labels)])
    return F.md5(F.to_json(payload, {"ignoreNullFields": "false"}))
