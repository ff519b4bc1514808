"""Keeping the last-arrived record per notice id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.text import is_blank


def latest_per_key(df: DataFrame, key: str, order: str, drop_blank_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Uses ``max_by`` over a struct of the row, which Spark aggregates partially on the
    map side, so a key holding a large share of the rows is reduced before the
    shuffle instead of landing whole in one task.
    """
    if drop_blank_keys:
        df = df.where(~is_blank(key))
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )
