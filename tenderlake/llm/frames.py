"""Shared helpers: staged intermediates, Arrow text access and skew-safe group totals."""

from __future__ import annotations

import atexit
import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.session import new_run_folder

SALTS = 32


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it from there.

    This cuts the lineage: an executor lost later costs a re-read, not a recomputation.
    The folder belongs to this application and is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    atexit.register(_discard, jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath)
    return spark.read.schema(df.schema).parquet(path)


def _discard(fs, jpath) -> None:
    with contextlib.suppress(Py4JError, OSError):  # the JVM may have ended first
        fs.delete(jpath, True)


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].tolist()
    data = memoryview(column.buffers()[2] or b"")
    for start, end in zip(ends, ends[1:]):
        yield bytes(data[start:end])


def salt_of(*columns: str, salts: int = SALTS) -> Column:
    """A number below ``salts`` that spreads the rows of one hot key over several tasks."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def with_group_totals(rows: DataFrame, key: str, spread_by: str, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Add totals of each row's group, even where one group holds much of the table.

    ``totals`` maps a new column to (``"count"``, ``"sum"``, ``"min"`` or ``"max"``, input column).
    Groups are first combined per salt, then over the salts; the totals return to the rows
    by key and salt, so no task ever receives all rows of one group. Null keys form a group.
    """
    again = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    once = {"count": lambda c: F.count(F.lit(1)), "sum": F.sum, "min": F.min, "max": F.max}
    salted = rows.withColumn("_salt", salt_of(spread_by))
    parts = salted.groupBy(key, "_salt").agg(*[once[how](column).alias(name) for name, (how, column) in totals.items()])
    whole = parts.groupBy(F.col(key).alias("_key")).agg(
        *[again[how](name).alias(name) for name, (how, _) in totals.items()],
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
    )
    return salted.join(
        explode_salts(whole).withColumnRenamed("_salt", "_part"),
        F.col(key).eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_part")),
    ).drop("_salt", "_part", "_key")


def explode_salts(groups: DataFrame) -> DataFrame:
    """One row per salt that a group occurs in, from the bit set in ``_salts``."""
    held = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("_salts", s) == 1)
    return groups.withColumn("_salt", F.explode(held)).drop("_salts")


def sample_by_hash(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows, those whose ``key`` has the smallest hashes.

    The rows are counted first, so that tasks pass on only about as many as are wanted, however large the table.
    """
    code = F.xxhash64(key)
    share = (1.25 * most + 50) / max(rows.count(), 1)
    near = rows if share >= 1 else rows.filter(F.pmod(code, F.lit(1 << 40)) < int(share * (1 << 40)))
    return near.orderBy(F.pmod(code, F.lit(1 << 40)), key).limit(most)


ROW = "_document_row"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a long of its own for each row, in the order of ``doc_id``.

    Ids that are unique and never null serve as they are. Otherwise the rows are numbered and written, so that
    different texts under one id, or without any, are told apart.
    """
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    number = F.monotonically_increasing_id()
    return stage(docs.withColumn(ROW, number).orderBy("doc_id", ROW).withColumn(ROW, number), "numbered-documents")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """What is left of ``rows`` (from :func:`with_row_ids`) without those that ``dropped`` names as ``doc_id``.

    The dropped numbers are written first: Spark knows their size when it plans the join, and copies them to
    all tasks only where they are few.
    """
    gone = stage(dropped.select(F.col("doc_id").alias(ROW)), "dropped-rows")
    return rows.join(gone, ROW, "left_anti").select(*[f"`{name}`" for name in rows.columns if name != ROW])
