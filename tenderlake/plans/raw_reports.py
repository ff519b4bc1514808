"""Jobs over a collected batch of raw notices (``notice_records``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.dates import publication_date
from tenderlake.functions.numbers import nan_to_null, value_band as band_of
from tenderlake.functions.text import classify_sector as sector_of
from tenderlake.functions.text import keyword_match as keyword_hit
from tenderlake.operators import filters
from tenderlake.operators.dedup import latest_per_key
from tenderlake.operators.flatten import flatten_select as flatten, run_time_literal
from tenderlake.operators.silver import silver_transform as to_silver
from tenderlake.schemas import DEFAULT_DAY, DEFAULT_MODALITY, SECTOR_RULES
from tenderlake.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_records")


def flatten_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row flattened to the thirteen Silver columns, arrival order kept."""
    return flatten(_records(spark, data_dir), keep=("arrival_seq",))


def classify_sector(spark: SparkSession, data_dir: str, rules=SECTOR_RULES) -> DataFrame:
    """Business sector of every raw row's description."""
    return _records(spark, data_dir).select(
        "arrival_seq", F.col("objetoCompra").alias("objeto_compra"), sector_of("objetoCompra", rules).alias("ramo_mei")
    )


def keyword_match(spark: SparkSession, data_dir: str, keywords=None) -> DataFrame:
    """Whether each raw description contains any keyword (default: the construction rule's)."""
    kws = list(keywords) if keywords is not None else list(SECTOR_RULES[0][1])
    return _records(spark, data_dir).select(
        "arrival_seq", F.col("objetoCompra").alias("objeto_compra"), keyword_hit("objetoCompra", kws).alias("matched")
    )


def value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value band of every raw row's estimated value."""
    v = nan_to_null(F.col("valorTotalEstimado"))
    return _records(spark, data_dir).select(
        "arrival_seq", v.alias("valor_total_estimado"), band_of(v).alias("faixa_valor")
    )


def collected_at(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Every raw row stamped with the batch's one processing time."""
    return _records(spark, data_dir).select("arrival_seq", "collected_at", run_time_literal(run_time).alias("data_coleta"))


def window_filter(spark: SparkSession, data_dir: str, start: str = DEFAULT_DAY, end: str = DEFAULT_DAY) -> DataFrame:
    """Raw rows published within [start, end] (yyyyMMdd, inclusive)."""
    return filters.window_filter(_records(spark, data_dir), start, end).select(
        "arrival_seq", "numeroControlePNCP", "dataPublicacaoPncp"
    )


def modality_filter(spark: SparkSession, data_dir: str, modality: int = DEFAULT_MODALITY) -> DataFrame:
    """Raw rows of one procurement method."""
    return filters.modality_filter(_records(spark, data_dir), modality).select(
        "arrival_seq", "numeroControlePNCP", "modalidadeId", "modalidadeNome"
    )


def state_filter(spark: SparkSession, data_dir: str, state: str | None = "sp") -> DataFrame:
    """Raw rows of one state (all rows when the state is empty)."""
    return filters.state_filter(_records(spark, data_dir), state).select(
        "arrival_seq", "numeroControlePNCP", F.col("unidadeOrgao.ufSigla").alias("uf")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived record of each notice id in the batch."""
    raw = _records(spark, data_dir).select(
        F.col("numeroControlePNCP").alias("numero_controle_pncp"),
        "arrival_seq",
        "batch_id",
        F.col("situacaoCompraNome").alias("situacao_nome"),
        nan_to_null(F.col("valorTotalEstimado")).alias("valor_total_estimado"),
    )
    return latest_per_key(raw, "numero_controle_pncp", "arrival_seq")


def silver_transform(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The batch as flat, classified, deduplicated Silver rows."""
    return to_silver(_records(spark, data_dir), run_time)


def arrival_lag_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily batch: how many rows arrived on time, late (1–7 days) or very late."""
    raw = _records(spark, data_dir)
    batch_day = F.try_to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    lag = F.datediff(batch_day, publication_date("dataPublicacaoPncp"))
    return (
        raw.select("batch_id", lag.alias("lag"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("lag").isNull()).alias("undated"),
            F.count_if(F.col("lag") <= 0).alias("on_time"),
            F.count_if(F.col("lag").between(1, 7)).alias("late"),
            F.count_if(F.col("lag") > 7).alias("very_late"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )
