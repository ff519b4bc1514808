"""Hand-made notices at every band boundary and keyword trap (all rows invented for the test)."""

import datetime as dt

import pytest

from tenderlake.operators import gold
from tenderlake.schemas import SILVER_SCHEMA
from tenderlake.functions import classify_sector, value_band
from pyspark.sql import functions as F

# id, uf, cnpj, published, ano, status, description, value, expected sector, expected band
EDGE = [
    ("E01", "SP", "A", "2026-05-10T08:00:00", 2026, "Divulgada", "REFORMA da escola", 17600.00, "Obras", "Ate R$17.600"),
    ("E02", "SP", "A", "2026-05-10T09:00:00", 2026, "Divulgada", "Licença de software", 17600.01, "TI", "R$17.601 a R$80.000"),
    ("E03", "SP", "B", "2026-05-10T10:00:00", 2026, "Revogada", "SERVIÇO de pintura", 80000.00, "Serviços", "R$17.601 a R$80.000"),
    ("E04", "SP", "B", "2026-05-11T08:00:00", 2026, "Divulgada", "Aquisição de papel", 80000.01, "Compras", "R$80.001 a R$500.000"),
    ("E05", "RJ", "C", "2026-05-10T08:00:00", 2026, "Divulgada", "Locação de veículo", 500000.00, "Outros", "R$80.001 a R$500.000"),
    ("E06", "RJ", "C", "2026-05-10T23:59:59", 2026, "Divulgada", "Serviço com mão de obra", 500000.01, "Obras", "Acima de R$500.000"),
    ("E07", "RJ", None, "2026-05-11T00:00:00", 2026, "Divulgada", "Compra de leitos de UTI adulto", 0.00, "TI", "Ate R$17.600"),
    ("E08", "RJ", "D", "2026-05-11T08:00:00", 2026, None, "Suporte de TI", -5.00, "Outros", "Ate R$17.600"),
    ("E09", "PE", "E", "2026-05-10T08:00:00", 2026, "Divulgada", None, None, "Outros", "Sem valor informado"),
    ("E10", "PE", "E", "2026-01-02T08:00:00", 2025, "Divulgada", "servico de pintura", 2.675, "Outros", "Ate R$17.600"),
    ("E11", None, "F", "not-a-date", 2026, "Divulgada", "Cobrança de tarifa", 50.25, "Obras", "Ate R$17.600"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (i, cnpj, "Agency", "City", uf, pub, ano, desc, 8, "Dispensa", 1, status, value, sector,
         dt.datetime(2026, 5, 12, tzinfo=dt.timezone.utc))
        for i, uf, cnpj, pub, ano, status, desc, value, sector, _ in EDGE
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_sector_and_band_of_every_edge_row(edge):
    got = {
        r.numero_controle_pncp: (r.s, r.b)
        for r in edge.select(
            "numero_controle_pncp", classify_sector("objeto_compra").alias("s"), value_band("valor_total_estimado").alias("b")
        ).collect()
    }
    assert got == {e[0]: (e[8], e[9]) for e in EDGE}


def test_monthly_series_of_edge_rows(edge):
    got = {
        (r.uf, r.ano, r.mes): (r.total_contratacoes, r.valor_total, r.orgaos_distintos)
        for r in gold.gold_by_month(edge).collect()
    }
    assert got == {
        (None, 2026, None): (1, 50.25, 1),
        ("PE", 2025, 1): (1, 2.68, 1),
        ("PE", 2026, 5): (1, 0.0, 1),
        ("RJ", 2026, 5): (4, 999995.01, 2),
        ("SP", 2026, 5): (4, 195200.02, 2),
    }


def test_state_table_rounds_half_up(edge):
    got = {r.uf: (r.total_contratacoes, r.valor_total, r.orgaos_distintos) for r in gold.gold_by_state(edge).collect()}
    assert got["PE"] == (2, 2.68, 1)


def test_nan_value_is_missing(spark, edge):
    nan_row = edge.limit(1).withColumn("valor_total_estimado", F.lit(float("nan")))
    r = gold.gold_by_band(nan_row).first()
    assert r.faixa_valor == "Sem valor informado" and r.valor_total == 0.0
