"""Reports on buying agencies: concentration within a state, and purchases that may have been split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import publication_date, year_month
from tenderlake.functions.numbers import money_decimal, money_round
from tenderlake.schemas import DEFAULT_MODALITY
from tenderlake.sources.tables import read_table


def agency_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of a state's monthly notices and estimated value each buying agency holds.

    Notices without an agency count together as one. A share of value is null when the month's value is 0.
    """
    ano, mes = year_month("ano_compra", "data_publicacao_pncp")
    notices = read_table(spark, data_dir, "silver_store").select(
        "uf", ano.alias("ano"), mes.alias("mes"), "cnpj_orgao", money_decimal("valor_total_estimado").alias("value")
    )
    agencies = notices.groupBy("uf", "ano", "mes", "cnpj_orgao").agg(
        F.count(F.lit(1)).alias("total_contratacoes"), F.coalesce(F.sum("value"), F.lit(0)).alias("value")
    )
    # One row per agency is left, so the window holds no more rows than a state has agencies.
    month = Window.partitionBy("uf", "ano", "mes")
    whole = F.sum("value").over(month)
    return agencies.select(
        "uf", "ano", "mes", "cnpj_orgao", "total_contratacoes",
        money_round("value").alias("valor_total"),
        (F.col("total_contratacoes") / F.sum("total_contratacoes").over(month)).alias("share_contratacoes"),
        F.when(whole != 0, F.col("value").cast("double") / whole.cast("double")).alias("share_valor"),
    )


def split_purchases(spark: SparkSession, data_dir: str, limit: float = 80_000.0, days: int = 30) -> DataFrame:
    """Waivers of one agency and sector that each stay within ``limit`` but together exceed it within ``days``.

    A notice's window ends with its own publication day. Values are first summed per day, so an agency with
    very many notices costs its window one row a day.
    """
    value = F.col("valor_total_estimado")
    small = (
        read_table(spark, data_dir, "silver_store")
        .where((F.col("modalidade_id") == DEFAULT_MODALITY) & F.col("cnpj_orgao").isNotNull() & (value > 0) & (value <= limit))
        .select("numero_controle_pncp", "cnpj_orgao", "ramo_mei", publication_date("data_publicacao_pncp").alias("dia"), "valor_total_estimado")
        .where(F.col("dia").isNotNull())
    )
    daily = small.groupBy("cnpj_orgao", "ramo_mei", "dia").agg(F.count(F.lit(1)).alias("notices"), F.sum(money_decimal(value)).alias("value"))
    recent = Window.partitionBy("cnpj_orgao", "ramo_mei").orderBy(F.unix_date("dia")).rangeBetween(1 - days, 0)
    exceeded = daily.select(
        F.col("cnpj_orgao").alias("agency"), F.col("ramo_mei").alias("sector"), F.col("dia").alias("day"),
        F.sum("notices").over(recent).alias("window_notices"), F.sum("value").over(recent).alias("total"),
    ).where(F.col("total") > money_decimal(F.lit(limit)))
    same = (F.col("cnpj_orgao") == F.col("agency")) & F.col("ramo_mei").eqNullSafe(F.col("sector")) & (F.col("dia") == F.col("day"))
    return small.join(exceeded, same).select(*small.columns, "window_notices", money_round("total").alias("window_value"))
