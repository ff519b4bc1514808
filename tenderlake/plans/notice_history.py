"""Every version of each notice, with the time it held.

The history table keeps open versions (the current ones) by publication month, like the flat table, and closed
versions by the batch that closed them. A batch therefore reads and rewrites only the months of the notices it
received and adds one partition; closed versions are never written again. Both take effect in one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.functions.numbers import nan_to_null
from tenderlake.functions.text import is_blank
from tenderlake.operators.flatten import flatten_select
from tenderlake.plans.silver_table import month_of
from tenderlake.schemas import SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from tenderlake.session import new_run_folder
from tenderlake.sources.store import partitions_holding, read_partitioned, replace_partitions, write_table
from tenderlake.sources.tables import read_table

COMPARED = [c for c in SILVER_COLUMNS if c not in (SILVER_KEY, "ramo_mei", "data_coleta")]
# The arrival of the record that opened a version; null for versions taken over from the flat table.
ARRIVAL = "arrival_seq"
PART = "parte"
OPEN = "open "
HISTORY_SCHEMA = T.StructType(
    [
        SILVER_SCHEMA[SILVER_KEY],
        T.StructField("versao", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        *[SILVER_SCHEMA[c] for c in COMPARED],
        T.StructField(ARRIVAL, T.LongType()),
        T.StructField(PART, T.StringType()),
    ]
)


def _open_part() -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(month_of(F.col("data_publicacao_pncp")), F.lit("undated")))


def _as_stored(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA])


def seed_history(silver: DataFrame, path: str) -> None:
    """Start a history from the flat table: each notice's row is its first version, held since it was processed."""
    first = silver.where(~is_blank(SILVER_KEY)).select(
        SILVER_KEY, F.lit(1).alias("versao"), F.col("data_coleta").alias("valid_from"), F.lit(None).alias("valid_to"),
        *[nan_to_null(c).alias(c) if c == "valor_total_estimado" else c for c in COMPARED],
        F.lit(None).alias(ARRIVAL), _open_part().alias(PART),
    )
    write_table(_as_stored(first), path, [PART])


def versions(rows: DataFrame) -> DataFrame:
    """Number the versions among ``rows`` of each notice, dropping rows equal to the one before.

    A stored version has its number in ``versao`` and comes first; received records have none. Records that
    arrived no later than the stored version's own are known already.
    """
    notice = Window.partitionBy(SILVER_KEY)
    arrivals = notice.orderBy(F.col("versao").isNull(), ARRIVAL)
    state = F.struct(*COMPARED)
    known = F.max(F.when(F.col("versao").isNotNull(), F.col(ARRIVAL))).over(notice)
    new = rows.withColumn("_known", known).where(F.col("versao").isNotNull() | F.col("_known").isNull() | (F.col(ARRIVAL) > F.col("_known")))
    opens = (F.row_number().over(arrivals) == 1) | ~state.eqNullSafe(F.lag(state).over(arrivals))
    return new.withColumn("_opens", opens).where("_opens").select(
        SILVER_KEY,
        (F.row_number().over(arrivals) - 1 + F.coalesce(F.first("versao").over(arrivals), F.lit(1))).alias("versao"),
        "valid_from", F.lead("valid_from").over(arrivals).alias("valid_to"), *COMPARED, ARRIVAL,
        F.lead(F.lit(True), 1, False).over(arrivals).alias("closed"),
    )


def extend_history(spark: SparkSession, path: str, records: DataFrame, batch: str) -> None:
    """Add the versions that a batch of raw notices opens, closing those they follow.

    ``batch`` names the load and must be new for each, in any order of names. Loading the same records again adds nothing.
    """
    received = flatten_select(records, keep=(ARRIVAL, "collected_at")).where(~is_blank(SILVER_KEY))
    received = received.withColumnRenamed("collected_at", "valid_from").withColumn("versao", F.lit(None).cast("int"))
    current = read_partitioned(spark, path, HISTORY_SCHEMA).where(F.col(PART).startswith(OPEN))
    ids = received.select(SILVER_KEY).distinct()
    old_parts = partitions_holding(current, ids, SILVER_KEY, PART)
    stored = current.where(F.col(PART).isin(old_parts)).join(ids, SILVER_KEY, "left_semi")
    columns = [SILVER_KEY, "versao", "valid_from", *COMPARED, ARRIVAL]
    merged = versions(stored.select(*columns).unionByName(received.select(*columns)))
    merged = merged.withColumn(PART, F.when(F.col("closed"), F.lit(f"closed {batch}")).otherwise(_open_part()))
    months = received.select(_open_part().alias(PART)).distinct()
    touched = sorted({*old_parts, *(row[0] for row in months.collect())})
    others = current.where(F.col(PART).isin(touched)).join(ids, SILVER_KEY, "left_anti")
    replace_partitions(_as_stored(merged).unionByName(others), path, [PART], [(part,) for part in touched])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, without bookkeeping columns."""
    return read_partitioned(spark, path, HISTORY_SCHEMA).drop(ARRIVAL, PART)


def notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every stored notice after loading the collected ones."""
    path = new_run_folder(spark, "notice-history")
    seed_history(read_table(spark, data_dir, "silver_store"), path)
    extend_history(spark, path, read_table(spark, data_dir, "notice_records"), "all")
    return read_history(spark, path)
