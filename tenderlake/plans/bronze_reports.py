"""Jobs over the raw store (``bronze_store``): merge, profile, rebuild and reconcile."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.text import classify_sector
from tenderlake.operators import bronze
from tenderlake.operators.flatten import run_time_literal
from tenderlake.operators.merge import rows_differ
from tenderlake.schemas import FLAT_COLUMNS, SILVER_COLUMNS, SILVER_KEY
from tenderlake.session import new_run_folder
from tenderlake.sources import messages as msg
from tenderlake.sources.tables import read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_store")


def flat_from_documents(store: DataFrame) -> DataFrame:
    """The thirteen flat columns read from each stored document that is a JSON object."""
    rec = msg.parsed_record("payload")
    typed = msg.typed_record(F.col("_p"))
    parsed = store.select("doc_key", rec.alias("_p")).where(F.col("_p").isNotNull())
    return parsed.select(
        F.col("doc_key").alias("numero_controle_pncp"),
        typed["orgaoEntidade"]["cnpj"].alias("cnpj_orgao"),
        typed["orgaoEntidade"]["razaoSocial"].alias("razao_social"),
        typed["unidadeOrgao"]["municipioNome"].alias("municipio_nome"),
        typed["unidadeOrgao"]["ufSigla"].alias("uf"),
        typed["dataPublicacaoPncp"].alias("data_publicacao_pncp"),
        typed["anoCompra"].alias("ano_compra"),
        typed["objetoCompra"].alias("objeto_compra"),
        typed["modalidadeId"].alias("modalidade_id"),
        typed["modalidadeNome"].alias("modalidade_nome"),
        typed["situacaoCompraId"].alias("situacao_id"),
        typed["situacaoCompraNome"].alias("situacao_nome"),
        typed["valorTotalEstimado"].alias("valor_total_estimado"),
    )


def silver_from_documents(store: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """A Silver table rebuilt from stored raw documents, without collecting again."""
    flat = flat_from_documents(store)
    return flat.withColumn("ramo_mei", classify_sector("objeto_compra")).withColumn(
        "data_coleta", run_time_literal(run_time)
    ).select(*SILVER_COLUMNS)


def silver_from_bronze(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The Silver table rebuilt from the raw store, written month-partitioned and read back."""
    from tenderlake.plans.silver_table import read_silver_table, seed_silver_table

    path = f"{new_run_folder(spark, 'silver-from-bronze')}/silver"
    seed_silver_table(silver_from_documents(_store(spark, data_dir), run_time), path)
    return read_silver_table(spark, path)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level fields the stored documents carry, are null in, or lack."""
    return bronze.field_profile(_store(spark, data_dir))


def reconcile(store: DataFrame, silver: DataFrame) -> DataFrame:
    """Ids missing from either layer, and flat rows that differ from their raw document."""
    b = flat_from_documents(store).alias("b")
    s = silver.select(*([SILVER_KEY] + FLAT_COLUMNS[1:])).alias("s")
    joined = b.join(s, F.col(f"b.{SILVER_KEY}") == F.col(f"s.{SILVER_KEY}"), "full_outer")
    compared = sorted(FLAT_COLUMNS[1:])
    differing = F.filter(
        F.array(*[F.when(rows_differ([c], "b", "s"), F.lit(c)) for c in compared]), lambda x: x.isNotNull()
    )
    status = (
        F.when(F.col(f"s.{SILVER_KEY}").isNull(), F.lit("only_bronze"))
        .when(F.col(f"b.{SILVER_KEY}").isNull(), F.lit("only_silver"))
        .when(F.size(differing) > 0, F.lit("differs"))
    )
    return joined.select(
        F.coalesce(F.col(f"b.{SILVER_KEY}"), F.col(f"s.{SILVER_KEY}")).alias(SILVER_KEY),
        status.alias("status"),
        F.when(status == "differs", differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    ).where(F.col("status").isNotNull())


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of the raw store against the stored Silver table."""
    return reconcile(_store(spark, data_dir), read_table(spark, data_dir, "silver_store"))


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-topic messages merged field by field, in offset order, into a working copy of the raw store."""
    from tenderlake.plans.bronze_table import merge_into_bronze, read_bronze_table, seed_bronze_table

    run = new_run_folder(spark, "bronze-upsert")
    path = f"{run}/bronze"
    seed_bronze_table(_store(spark, data_dir), path)
    messages = read_table(spark, data_dir, "notice_messages")
    merge_into_bronze(spark, path, bronze.valid_documents(messages, "msg_value", "msg_offset"), run)
    return read_bronze_table(spark, path)
