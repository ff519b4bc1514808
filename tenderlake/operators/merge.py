"""Keyed merges: last arrival wins, incoming nulls overwrite, nothing is deleted.

All merges are set-based: one join of the incoming batch against the stored
keys, never a write per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.dates import publication_day_key, year_month
from tenderlake.functions.numbers import nan_to_null
from tenderlake.schemas import SILVER_COLUMNS, SILVER_COMPARED_COLUMNS, SILVER_KEY

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def _join_cond(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def keyed_merge(
    target: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    null_safe_keys: bool = True,
) -> DataFrame:
    """Merge one-row-per-key ``incoming`` into ``target``.

    A key only in the target keeps its row. A key in both takes every column
    ``incoming`` supplies (nulls included) and keeps the target's other columns.
    A new key takes the supplied columns, the rest null. Nothing is deleted.
    """
    supplied = [c for c in incoming.columns if c not in keys]
    t = target.alias("t")
    i = incoming.alias("i")
    cond = _join_cond(t, i, keys, null_safe_keys)
    kept = t.join(i, cond, "left_anti").select(*[F.col(f"t.{c}") for c in target.columns])
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(f"i.{c}").alias(c))
        elif c in supplied:
            cols.append(F.col(f"i.{c}").alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    touched = i.join(t, cond, "left").select(*cols)
    return kept.unionByName(touched)


def _normalised(c: str, side: str) -> Column:
    col = F.col(f"{side}.{c}")
    return nan_to_null(col) if c == "valor_total_estimado" else col


def rows_differ(columns: list[str], left: str = "old", right: str = "new") -> Column:
    """True when any column differs, null-safe, with NaN counted as null."""
    diffs = [~_normalised(c, left).eqNullSafe(_normalised(c, right)) for c in columns]
    return reduce(lambda a, b: a | b, diffs)


def _group_keys(prefix: str, side: str) -> list[Column]:
    ano, mes = year_month(F.col(f"{side}.ano_compra"), F.col(f"{side}.data_publicacao_pncp"))
    return [
        F.col(f"{side}.uf").alias(f"{prefix}uf"),
        publication_day_key(F.col(f"{side}.data_publicacao_pncp")).alias(f"{prefix}dia"),
        ano.alias(f"{prefix}ano"),
        mes.alias(f"{prefix}mes"),
    ]


def silver_change_log(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every incoming notice: its new Silver row, change kind and old/new Gold group keys.

    ``incoming`` holds one Silver row per id. ``change`` is insert, update or
    unchanged; comparison covers every column except ``data_coleta``.
    """
    old = current.select(*SILVER_COLUMNS).alias("old")
    new = incoming.select(*SILVER_COLUMNS).alias("new")
    joined = new.join(old, F.col(f"new.{SILVER_KEY}") == F.col(f"old.{SILVER_KEY}"), "left")
    change = (
        F.when(F.col(f"old.{SILVER_KEY}").isNull(), F.lit(INSERT))
        .when(rows_differ(SILVER_COMPARED_COLUMNS), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(
        *[F.col(f"new.{c}").alias(c) for c in SILVER_COLUMNS],
        change.alias("change"),
        *_group_keys("old_", "old"),
        *_group_keys("new_", "new"),
    )


def change_counts(change_log: DataFrame) -> DataFrame:
    """One row: how many incoming ids were inserted, updated and left unchanged."""
    return change_log.agg(
        F.count_if(F.col("change") == INSERT).alias("inserted"),
        F.count_if(F.col("change") == UPDATE).alias("updated"),
        F.count_if(F.col("change") == UNCHANGED).alias("unchanged"),
    )


def replace_rows(current: DataFrame, incoming: DataFrame, key: str = SILVER_KEY) -> DataFrame:
    """Stored rows not received, plus every incoming row replacing its stored one whole."""
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
