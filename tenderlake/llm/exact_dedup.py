"""Exact duplicate removal in three combining steps that no hot text can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.frames import ROW, explode_salts, salt_of, with_row_ids, without_rows
from tenderlake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def duplicate_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the size of its group, and whether it is kept.

    Texts are equal when they are identical after lower-casing A-Z; null reads as empty, and
    the largest ``doc_id`` stays. Of rows that repeat both id and text, one is kept; null ids
    lose to any other. An empty table gives no rows.

    Map tasks combine equal texts locally; (digest, salt) groups combine those results, so a
    text held by a third of all rows is spread over many tasks; a last step combines the
    winners of the salts. Each step groups by the full text besides its digest. Documents then
    take their group's verdict by digest alone, which is safe because a digest that stood for
    two texts fails the job.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    rows = docs.select("doc_id", text.alias("content")).select(
        "doc_id", "content", F.sha2("content", 256).alias("text_sha256"), salt_of("doc_id").alias("_salt")
    )
    salted = rows.groupBy("text_sha256", "_salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    winners = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "content")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        )
        .groupBy("text_sha256")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
            F.max("_salts").alias("_salts"),
            F.count(F.lit(1)).alias("texts"),
        )
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
            F.raise_error(F.concat(F.lit("two texts share the digest "), "text_sha256")).cast("long")))
        .drop("texts")
    )
    copies = Window.partitionBy("text_sha256", "_salt", "doc_id").orderBy("doc_id")
    return (
        rows.drop("content")
        .join(explode_salts(winners), ["text_sha256", "_salt"])
        .withColumn("_copy", F.row_number().over(copies))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies (the largest id stays), columns unchanged."""
    rows = with_row_ids(docs)
    return without_rows(rows, duplicate_verdicts(rows.withColumn("doc_id", F.col(ROW))).filter("not kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate verdicts over the stored ``documents`` table."""
    return duplicate_verdicts(read_table(spark, data_dir, "documents"))
