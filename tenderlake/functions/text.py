"""Keyword matching and the business-sector classifier."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake.schemas import SECTOR_FALLBACK, SECTOR_RULES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_match(text: Column | str, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any keyword as a literal substring.

    Accent-sensitive (no Unicode normalisation) and case-insensitive; keywords are
    literal text, never patterns. A null text gives false.
    """
    lowered = F.lower(_col(text))
    if not keywords:
        return F.lit(False)
    hit = reduce(lambda acc, kw: acc | lowered.contains(F.lit(kw)), keywords[1:], lowered.contains(F.lit(keywords[0])))
    return F.coalesce(hit, F.lit(False))


def classify_sector(
    text: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = SECTOR_RULES,
    fallback: str = SECTOR_FALLBACK,
) -> Column:
    """Label of the first rule whose keywords match the text; ``fallback`` otherwise."""
    if not rules:
        return F.lit(fallback)
    label, kws = rules[0]
    expr = F.when(keyword_match(text, kws), F.lit(label))
    for label, kws in rules[1:]:
        expr = expr.when(keyword_match(text, kws), F.lit(label))
    return expr.otherwise(F.lit(fallback))


def is_blank(text: Column | str) -> Column:
    """True for null text or text that is empty after trimming white space."""
    c = _col(text)
    return c.isNull() | (F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) == 0)
