"""The stored Silver table: partitioned by publication month, merged by notice id.

Layout: one folder per publication month (``mes_publicacao=yyyy-MM``; rows with
no readable date in the default partition). A merge reads only the id and month
columns of the whole table to find where received notices live, then rewrites
just the months that gain, lose or change rows, so a daily batch costs a scan
of two columns plus the touched months, not a rewrite of history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.functions.dates import publication_date
from tenderlake.operators.merge import change_counts, keyed_merge, silver_change_log
from tenderlake.schemas import SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from tenderlake.sources.store import (
    discard_staged,
    partitions_holding,
    read_partitioned,
    replace_partitions,
    stage,
    stage_once,
    write_table,
)

MONTH_PARTITION = "mes_publicacao"
VERSION = "arrival_version"
STORED_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [T.StructField(VERSION, T.LongType()), T.StructField(MONTH_PARTITION, T.StringType())]
)


def month_of(publication_text) -> "F.Column":
    """Partition value: the publication month as yyyy-MM, null when unreadable."""
    return F.date_format(publication_date(publication_text), "yyyy-MM")


def _stored(df: DataFrame, version=None) -> DataFrame:
    v = F.col(version) if isinstance(version, str) else (version if version is not None else F.lit(None))
    return df.select(
        *SILVER_COLUMNS, v.cast("long").alias(VERSION), month_of(F.col("data_publicacao_pncp")).alias(MONTH_PARTITION)
    )


def seed_silver_table(silver: DataFrame, path: str) -> None:
    """Write a Silver DataFrame as the stored, month-partitioned table at ``path``."""
    write_table(_stored(silver), path, [MONTH_PARTITION])


def read_silver_table(spark: SparkSession, path: str, with_bookkeeping: bool = False) -> DataFrame:
    """The stored Silver table (the 15 Silver columns unless bookkeeping is asked for)."""
    df = read_partitioned(spark, path, STORED_SCHEMA)
    return df if with_bookkeeping else df.select(*SILVER_COLUMNS)


@dataclass
class MergeResult:
    """What a merge did: the staged change log and the per-kind counts."""

    change_log: DataFrame
    inserted: int
    updated: int
    unchanged: int
    months: list


def merge_into_silver(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    work_root: str,
    version: str | None = None,
    log_path: str | None = None,
) -> MergeResult:
    """Replace or add the incoming notices (one row per id) in the stored table.

    With ``version``, an incoming row is applied only when its version is not
    older than the stored row's, so replays and out-of-order batches converge.
    The change log (ids, kinds, old and new group keys) is staged before the
    table changes. With ``log_path``, a replayed merge reuses the log of its first attempt: by then the
    table may hold the new rows, and would show no change.
    """
    inc_cols = SILVER_COLUMNS + ([version] if version else [])
    inc, inc_path = stage(incoming.select(*inc_cols), work_root, "incoming")
    current = read_silver_table(spark, path, with_bookkeeping=True)
    old_months = partitions_holding(current, inc, SILVER_KEY, MONTH_PARTITION)
    received_old = current.where(_month_in(old_months)).join(inc.select(SILVER_KEY), SILVER_KEY, "left_semi")
    if version:
        stale = (
            inc.alias("n")
            .join(received_old.alias("o"), SILVER_KEY)
            .where(F.col(f"o.{VERSION}") > F.col(f"n.{version}"))
            .select(SILVER_KEY)
        )
        inc = inc.join(stale, SILVER_KEY, "left_anti")
    changes = silver_change_log(received_old, inc)
    log = stage_once(changes, log_path) if log_path else stage(changes, work_root, "changes")[0]
    counts = change_counts(log).first()
    new_rows = _stored(inc, version)
    months = list({*old_months, *(r[0] for r in new_rows.select(MONTH_PARTITION).distinct().collect())})
    scope = current.where(_month_in(months))
    rows = scope.join(inc.select(SILVER_KEY), SILVER_KEY, "left_anti").unionByName(new_rows)
    replace_partitions(rows, path, [MONTH_PARTITION], [(m,) for m in months])
    discard_staged(spark, inc_path)
    return MergeResult(log, counts["inserted"], counts["updated"], counts["unchanged"], months)


def merge_columns_into_silver(spark: SparkSession, path: str, incoming: DataFrame, work_root: str) -> list:
    """Column-wise keyed merge: incoming (key + supplied columns, one row per key) into the table.

    A key in both takes every supplied column (nulls included) and keeps its
    other columns and its version; a new key gets nulls in them. Keys compare null-safe, so a
    null key matches the stored null key. Only the touched months are rewritten.
    Returns the touched months.
    """
    inc, inc_path = stage(incoming, work_root, "incoming")
    current = read_silver_table(spark, path, with_bookkeeping=True)
    ids = inc.select(SILVER_KEY)
    old_months = partitions_holding(current, inc, SILVER_KEY, MONTH_PARTITION)
    held = current.where(_month_in(old_months))
    received_old = held.join(ids, held[SILVER_KEY].eqNullSafe(ids[SILVER_KEY]), "left_semi")
    merged = keyed_merge(received_old.select(*SILVER_COLUMNS), inc, [SILVER_KEY])
    versions = received_old.select(F.col(SILVER_KEY).alias("_key"), VERSION)
    merged = merged.join(versions, merged[SILVER_KEY].eqNullSafe(versions["_key"]), "left")
    new_rows, rows_path = stage(_stored(merged, VERSION), work_root, "merged-rows")
    months = list({*old_months, *(r[0] for r in new_rows.select(MONTH_PARTITION).distinct().collect())})
    scope = current.where(_month_in(months))
    rows = scope.join(ids, scope[SILVER_KEY].eqNullSafe(ids[SILVER_KEY]), "left_anti").unionByName(new_rows)
    replace_partitions(rows, path, [MONTH_PARTITION], [(m,) for m in months])
    discard_staged(spark, inc_path)
    discard_staged(spark, rows_path)
    return months


def _month_in(months: list) -> "F.Column":
    named = [m for m in months if m is not None]
    cond = F.col(MONTH_PARTITION).isin(named) if named else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(MONTH_PARTITION).isNull()
    return cond


def table_rows(spark: SparkSession, path: str) -> int:
    """Row count of the stored table."""
    return read_partitioned(spark, path, STORED_SCHEMA).count()
