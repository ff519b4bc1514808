"""Merging a collected batch into the stored Silver and Gold tables.

The ``(spark, data_dir)`` jobs seed working copies of the stored tables under
the cluster's shared work folder, apply the batch there, and return the result,
so the same code that maintains production tables can be run against any data
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.operators import gold
from tenderlake.operators.dedup import latest_per_key
from tenderlake.functions.text import classify_sector
from tenderlake.operators.flatten import flat_columns, flatten_select
from tenderlake.operators.merge import (
    INSERT,
    UNCHANGED,
    UPDATE,
    change_counts,
    replace_rows,
    rows_differ,
    silver_change_log,
)
from tenderlake.operators.silver import silver_transform
from tenderlake.plans.gold_tables import read_gold_tables, refresh_gold, write_gold_tables
from tenderlake.plans.silver_table import (
    merge_columns_into_silver,
    merge_into_silver,
    read_silver_table,
    seed_silver_table,
)
from tenderlake.functions.text import is_blank
from tenderlake.schemas import GOLD_MONTH, GOLD_PERIOD_TABLES, SILVER_COLUMNS, SILVER_COMPARED_COLUMNS, SILVER_KEY
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_records")


def _silver_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_store")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batch flattened and merged into the Silver table column by column.

    Keys compare exactly and a null key matches null; the last arrival per key
    wins; supplied columns overwrite (nulls too) and the stored sector and
    collection time are kept. The touched months of the working copy are rewritten.
    """
    run = new_run_folder(spark, "keyed-upsert")
    path = f"{run}/silver"
    seed_silver_table(_silver_store(spark, data_dir), path)
    flat = flatten_select(_records(spark, data_dir), keep=("arrival_seq",))
    incoming = latest_per_key(flat, SILVER_KEY, "arrival_seq", drop_blank_keys=False).drop("arrival_seq")
    merge_columns_into_silver(spark, path, incoming, run)
    return read_silver_table(spark, path)


def _incoming_silver(spark: SparkSession, data_dir: str, run_time) -> DataFrame:
    return silver_transform(_records(spark, data_dir), run_time)


def silver_upsert(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The batch's Silver rows merged into the stored Silver table: received ids replaced whole."""
    run = new_run_folder(spark, "silver-upsert")
    path = f"{run}/silver"
    seed_silver_table(_silver_store(spark, data_dir), path)
    merge_into_silver(spark, path, _incoming_silver(spark, data_dir, run_time), run)
    return read_silver_table(spark, path)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incoming notices the Silver merge inserts, changes and leaves unchanged."""
    log = silver_change_log(_silver_store(spark, data_dir), _incoming_silver(spark, data_dir, None))
    return change_counts(log)


def table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the Silver table after merging the batch."""
    merged = replace_rows(_silver_store(spark, data_dir).select(*SILVER_COLUMNS), _incoming_silver(spark, data_dir, None))
    return merged.agg(F.count(F.lit(1)).alias("n"))


def silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted and changed notices of the batch with their old and new group keys."""
    log = silver_change_log(_silver_store(spark, data_dir), _incoming_silver(spark, data_dir, None))
    return log.where(F.col("change").isin(INSERT, UPDATE)).select(
        SILVER_KEY, "change", "old_uf", "old_dia", "old_ano", "old_mes", "new_uf", "new_dia", "new_ano", "new_mes"
    )


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily batch merged in order: arrivals, redeliveries, and what the merge did.

    Set-based: each id's state before a batch is the winning row of its latest
    earlier batch (a window over that id's batches), or the stored row, so no
    batch needs to be merged for real to report on the next one.
    """
    raw = _records(spark, data_dir)
    arrivals = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        (F.count(F.lit(1)) - F.count_distinct("arrival_seq")).alias("redelivered"),
        F.count_if(is_blank("numeroControlePNCP")).alias("missing_id"),
        F.count_distinct(F.when(~is_blank("numeroControlePNCP"), F.col("numeroControlePNCP"))).alias("distinct_ids"),
    )
    per_batch = _winners_per_batch(raw)
    stored = _silver_store(spark, data_dir).select(*SILVER_COLUMNS)
    w = Window.partitionBy(SILVER_KEY).orderBy("batch_id")
    prev = per_batch.select(
        "batch_id",
        SILVER_KEY,
        F.lag(F.struct(*SILVER_COMPARED_COLUMNS)).over(w).alias("_prev"),
        F.struct(*SILVER_COMPARED_COLUMNS).alias("_new"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    with_stored = prev.join(
        stored.select(SILVER_KEY, F.struct(*SILVER_COMPARED_COLUMNS).alias("_stored")), SILVER_KEY, "left"
    )
    before = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev"))
    exists = F.when(F.col("_first"), F.col("_stored").isNotNull()).otherwise(F.lit(True))
    diff = rows_differ(SILVER_COMPARED_COLUMNS, "_before", "_new")
    kinds = with_stored.select("batch_id", before.alias("_before"), "_new", exists.alias("_exists")).select(
        "batch_id",
        F.when(~F.col("_exists"), F.lit(INSERT)).when(diff, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED)).alias("change"),
    )
    merged = kinds.groupBy("batch_id").agg(
        F.count_if(F.col("change") == INSERT).alias("inserted"),
        F.count_if(F.col("change") == UPDATE).alias("updated"),
        F.count_if(F.col("change") == UNCHANGED).alias("unchanged"),
    )
    base_rows = stored.count()
    # Batch ids are days: a running total over the few-thousand report rows.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        arrivals.join(merged, "batch_id", "left")
        .na.fill(0, ["inserted", "updated", "unchanged"])
        .withColumn("silver_rows", F.lit(base_rows) + F.sum("inserted").over(running))
        .select(
            "batch_id", "received", "redelivered", "missing_id", "distinct_ids",
            "inserted", "updated", "unchanged", F.col("silver_rows").cast("long"),
        )
    )


def _winners_per_batch(raw: DataFrame) -> DataFrame:
    """The Silver row of each (batch, id): last arrival within the batch."""
    rows = raw.select("batch_id", "arrival_seq", *flat_columns()).where(~is_blank(SILVER_KEY))
    win = rows.groupBy("batch_id", SILVER_KEY).agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("batch_id", SILVER_KEY)]), F.col("arrival_seq")).alias("_r")
    )
    out = win.select("batch_id", SILVER_KEY, "_r.*").drop("arrival_seq")
    return out.withColumn("ramo_mei", classify_sector("objeto_compra"))


def _merge_and_refresh(spark: SparkSession, data_dir: str, label: str, run_time=None, periods=True, monthly=True) -> str:
    """Seed Silver and the chosen Gold datasets from the stored tables, merge the batch, refresh Gold."""
    run = new_run_folder(spark, label)
    silver_path, gold_root = f"{run}/silver", f"{run}/gold"
    store = _silver_store(spark, data_dir)
    seed_silver_table(store, silver_path)
    tables = (GOLD_PERIOD_TABLES if periods else []) + ([GOLD_MONTH] if monthly else [])
    write_gold_tables(gold.gold_rebuild(store, tables=tables), gold_root, run, periods, monthly)
    result = merge_into_silver(spark, silver_path, _incoming_silver(spark, data_dir, run_time), run)
    refresh_gold(spark, gold_root, silver_path, result.change_log, run_time, periods, monthly)
    return gold_root


def gold_period_upsert(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The four period tables after merging the batch, rewritten only for the touched days."""
    gold_root = _merge_and_refresh(spark, data_dir, "gold-period-upsert", run_time, monthly=False)
    return read_gold_tables(spark, gold_root, GOLD_PERIOD_TABLES).drop("ano", "mes")


def gold_month_upsert(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The monthly series after merging the batch, rewritten only for the touched months."""
    gold_root = _merge_and_refresh(spark, data_dir, "gold-month-upsert", run_time, periods=False)
    return read_gold_tables(spark, gold_root, [GOLD_MONTH]).select(
        "uf", "ano", "mes", "total_contratacoes", "valor_total", "orgaos_distintos", "data_atualizacao"
    )
