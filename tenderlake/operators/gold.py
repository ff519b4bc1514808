"""Gold aggregates by state: sector, state, value band, status and month.

Every aggregate is one ``groupBy`` whose partial (map-side) aggregation runs
before the shuffle, so a state or agency holding a large share of the notices is
pre-reduced per input partition. Money is summed as an exact decimal and
rounded half away from zero to cents at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions.dates import publication_day_key, year_month
from tenderlake.functions.numbers import money_decimal, money_round, nan_to_null, value_band
from tenderlake.operators.flatten import run_time_literal
from tenderlake.schemas import (
    DEFAULT_DAY,
    GOLD_BAND,
    GOLD_MONTH,
    GOLD_SECTOR,
    GOLD_STATE,
    GOLD_STATUS,
    GOLD_TABLES,
)

def gold_input(silver: DataFrame) -> DataFrame:
    """The narrow projection every Gold aggregate reads, with derived dimensions."""
    ano, mes = year_month("ano_compra", "data_publicacao_pncp")
    v = nan_to_null(F.col("valor_total_estimado"))
    return silver.select(
        "uf",
        "ramo_mei",
        "situacao_nome",
        "cnpj_orgao",
        v.alias("valor"),
        money_decimal(v).alias("valor_dec"),
        value_band(v).alias("faixa_valor"),
        ano.alias("ano"),
        mes.alias("mes"),
        publication_day_key("data_publicacao_pncp").alias("dia"),
    )


def _money_aggs(with_max: bool = False) -> list:
    aggs = [F.count(F.lit(1)).alias("total_contratacoes"), F.sum("valor_dec").alias("_total")]
    if with_max:
        aggs.append(F.max("valor").alias("_max"))
    return aggs


def _finish(df: DataFrame, with_max: bool = False) -> DataFrame:
    df = df.withColumn("valor_total", money_round("_total"))
    if with_max:
        df = df.withColumn("valor_maximo", money_round("_max"))
    return df.drop("_total", "_max")


def aggregate_by(
    gin: DataFrame,
    dims: list[str],
    *,
    with_max: bool = False,
    with_agencies: bool = False,
    per_day: bool = False,
) -> DataFrame:
    """Count, exact money total (and optionally max, distinct agencies) per ``dims``.

    With ``per_day`` the publication day is added to the grouping as the period.
    """
    keys = (["dia"] if per_day else []) + dims
    aggs = _money_aggs(with_max)
    if with_agencies:
        aggs.append(F.count_distinct("cnpj_orgao").alias("orgaos_distintos"))
    out = _finish(gin.groupBy(*keys).agg(*aggs), with_max)
    if per_day:
        out = out.withColumn("periodo_inicio", F.col("dia")).withColumn("periodo_fim", F.col("dia")).drop("dia")
    return out


def _labelled(df: DataFrame, period_start, period_end, run_time, columns) -> DataFrame:
    if period_start is not None:
        df = df.withColumns({"periodo_inicio": F.lit(period_start), "periodo_fim": F.lit(period_end)})
    return df.withColumn("data_atualizacao", run_time_literal(run_time)).select(*columns)


def gold_by_sector(
    silver: DataFrame, period_start: str = DEFAULT_DAY, period_end: str = DEFAULT_DAY, run_time: dt.datetime | None = None
) -> DataFrame:
    """Notices, total and maximum value per state and stored business sector."""
    agg = aggregate_by(gold_input(silver), ["uf", "ramo_mei"], with_max=True)
    return _labelled(
        agg,
        period_start,
        period_end,
        run_time,
        ["periodo_inicio", "periodo_fim", "uf", "ramo_mei", "total_contratacoes", "valor_total", "valor_maximo", "data_atualizacao"],
    )


def gold_by_state(
    silver: DataFrame, period_start: str = DEFAULT_DAY, period_end: str = DEFAULT_DAY, run_time: dt.datetime | None = None
) -> DataFrame:
    """Notices, total value and exact distinct buying agencies per state."""
    agg = aggregate_by(gold_input(silver), ["uf"], with_agencies=True)
    return _labelled(
        agg,
        period_start,
        period_end,
        run_time,
        ["periodo_inicio", "periodo_fim", "uf", "total_contratacoes", "valor_total", "orgaos_distintos", "data_atualizacao"],
    )


def gold_by_band(
    silver: DataFrame, period_start: str = DEFAULT_DAY, period_end: str = DEFAULT_DAY, run_time: dt.datetime | None = None
) -> DataFrame:
    """Notices and total value per state and value band (empty bands give no row)."""
    agg = aggregate_by(gold_input(silver), ["uf", "faixa_valor"])
    return _labelled(
        agg,
        period_start,
        period_end,
        run_time,
        ["periodo_inicio", "periodo_fim", "uf", "faixa_valor", "total_contratacoes", "valor_total", "data_atualizacao"],
    )


def gold_by_status(
    silver: DataFrame, period_start: str = DEFAULT_DAY, period_end: str = DEFAULT_DAY, run_time: dt.datetime | None = None
) -> DataFrame:
    """Notices and total value per state and status name."""
    agg = aggregate_by(gold_input(silver), ["uf", "situacao_nome"])
    return _labelled(
        agg,
        period_start,
        period_end,
        run_time,
        ["periodo_inicio", "periodo_fim", "uf", "situacao_nome", "total_contratacoes", "valor_total", "data_atualizacao"],
    )


def gold_by_month(silver: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Monthly series: notices, total value and distinct agencies per state, purchase year and publication month."""
    agg = aggregate_by(gold_input(silver), ["uf", "ano", "mes"], with_agencies=True)
    return agg.withColumn("data_atualizacao", run_time_literal(run_time)).select(
        "uf", "ano", "mes", "total_contratacoes", "valor_total", "orgaos_distintos", "data_atualizacao"
    )


def money_by_state(silver: DataFrame) -> DataFrame:
    """Exact total and maximum value per state, rounded to cents."""
    return aggregate_by(gold_input(silver), ["uf"], with_max=True).select("uf", "valor_total", "valor_maximo")


def gold_by_state_approx(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per-state counts and exact totals with a HyperLogLog++ distinct-agency estimate.

    The estimate needs no shuffle of agency ids, so it fits streaming and very large inputs.
    """
    gin = gold_input(silver)
    agg = gin.groupBy("uf").agg(
        F.count(F.lit(1)).alias("total_contratacoes"),
        F.sum("valor_dec").alias("_total"),
        F.approx_count_distinct("cnpj_orgao", relative_error).alias("orgaos_distintos_aprox"),
    )
    return _finish(agg).select("uf", "total_contratacoes", "valor_total", "orgaos_distintos_aprox")


# Grouping dimensions of each Gold table, beyond the period when it has one.
GOLD_DIMENSIONS = {
    GOLD_SECTOR: ["uf", "ramo_mei"],
    GOLD_STATE: ["uf"],
    GOLD_BAND: ["uf", "faixa_valor"],
    GOLD_STATUS: ["uf", "situacao_nome"],
    GOLD_MONTH: ["uf", "ano", "mes"],
}
_BUNDLE_DIMS = ["dia", "uf", "ramo_mei", "faixa_valor", "situacao_nome", "ano", "mes"]


def _grouping_id(dims: list[str]) -> int:
    """Spark's grouping_id for a set: bit set for each bundle dimension left out (first = highest bit)."""
    n = len(_BUNDLE_DIMS)
    return sum(1 << (n - 1 - i) for i, d in enumerate(_BUNDLE_DIMS) if d not in dims)


def _bundle(
    gin: DataFrame, period_start, period_end, run_time, per_day: bool, tables=tuple(GOLD_DIMENSIONS)
) -> DataFrame:
    """The five tables in one aggregation over grouping sets: one scan and one shuffle.

    Each table is one grouping set; ``grouping_id`` tells the tables apart, so a
    real null in a dimension stays its own group.
    """
    sets = {}
    for table, dims in GOLD_DIMENSIONS.items():
        if table not in tables:
            continue
        full = (["dia"] if per_day and table != GOLD_MONTH else []) + dims
        sets[table] = full
    agg = gin.groupingSets(
        [[F.col(c) for c in dims] for dims in sets.values()], *_BUNDLE_DIMS
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total_contratacoes"),
        F.sum("valor_dec").alias("_total"),
        F.max("valor").alias("_max"),
        F.count_distinct("cnpj_orgao").alias("_agencies"),
    )
    table = None
    for name, dims in sets.items():
        cond = F.col("_gid") == F.lit(_grouping_id(dims))
        table = F.when(cond, F.lit(name)) if table is None else table.when(cond, F.lit(name))
    out = agg.withColumn("table", table)
    if per_day:
        out = out.where((F.col("table") == GOLD_MONTH) | F.col("dia").isNotNull())
        period = F.when(F.col("table") != GOLD_MONTH, F.col("dia"))
        out = out.withColumns({"periodo_inicio": period, "periodo_fim": period})
    else:
        is_period = F.col("table") != GOLD_MONTH
        out = out.withColumns(
            {
                "periodo_inicio": F.when(is_period, F.lit(period_start)),
                "periodo_fim": F.when(is_period, F.lit(period_end)),
            }
        )
    t = F.col("table")
    return out.select(
        "table",
        "periodo_inicio",
        "periodo_fim",
        "uf",
        "ano",
        "mes",
        "ramo_mei",
        "faixa_valor",
        "situacao_nome",
        "total_contratacoes",
        money_round("_total").alias("valor_total"),
        F.when(t == GOLD_SECTOR, money_round("_max")).alias("valor_maximo"),
        F.when(t.isin(GOLD_STATE, GOLD_MONTH), F.col("_agencies")).alias("orgaos_distintos"),
        run_time_literal(run_time).alias("data_atualizacao"),
    )


def gold_bundle(
    silver: DataFrame,
    period_start: str = DEFAULT_DAY,
    period_end: str = DEFAULT_DAY,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """All five Gold aggregates over one shared input, tagged by table name.

    The five tables are grouping sets of a single aggregation, so the Silver
    table is scanned once and shuffled once, with no cache to manage.
    """
    return _bundle(gold_input(silver), period_start, period_end, run_time, per_day=False)


def gold_rebuild(silver: DataFrame, run_time: dt.datetime | None = None, tables=GOLD_TABLES) -> DataFrame:
    """The Gold tables (default all five) from a whole Silver table: one period per publication day.

    Rows without a readable publication day have no period and count only in the
    monthly series.
    """
    return _bundle(gold_input(silver), None, None, run_time, per_day=True, tables=tuple(tables))


# Reading order of each Gold table: (column, descending) pairs; ties fall to the later keys.
GOLD_ORDER = {
    GOLD_SECTOR: [("uf", False), ("total_contratacoes", True), ("ramo_mei", False)],
    GOLD_STATUS: [("uf", False), ("total_contratacoes", True), ("situacao_nome", False)],
    GOLD_STATE: [("total_contratacoes", True), ("uf", False)],
    GOLD_BAND: [("uf", False), ("faixa_valor", False)],
    GOLD_MONTH: [("uf", False), ("ano", False), ("mes", False)],
}


def gold_ordering(bundle: DataFrame) -> DataFrame:
    """Reading position of every Gold row within its table (1-based).

    A Gold table holds one row per state and label (sector, band, status, month),
    a size set by those label sets rather than by the notice volume, so numbering
    each table in one window partition is cheap.
    """
    # Within a table only its own sort keys differ; those of the others are null throughout.
    keys = [(F.when(F.col("table") == table, F.col(c)), descending) for table, order in GOLD_ORDER.items() for c, descending in order]
    reading = Window.partitionBy("table").orderBy(*[key.desc_nulls_last() if descending else key.asc_nulls_first() for key, descending in keys])
    return bundle.where(F.col("table").isin(*GOLD_ORDER)).withColumn("position", F.row_number().over(reading).cast("long")).select(
        "table", "position", "uf", "ano", "mes", "ramo_mei", "faixa_valor", "situacao_nome", "total_contratacoes"
    )
