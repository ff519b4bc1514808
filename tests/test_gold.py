import datetime as dt

import pytest

from conftest import sf_dir
from oracle import assert_same, duck

T = dt.datetime(2026, 10, 15, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)


REBUILD_STATE_SQL = """
SELECT d AS periodo_inicio, d AS periodo_fim, uf, count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM (SELECT uf, cnpj_orgao,
             strftime(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
                 '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\\z|[T ])', 1), ''), '%Y-%m-%d'), '%Y%m%d') AS d,
             CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
WHERE d IS NOT NULL
GROUP BY d, uf
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rebuild_has_one_period_per_publication_day(spark, sf):
    from pyspark.sql import functions as F

    from tenderlake.operators import gold
    from tenderlake.sources.tables import read_table

    silver = read_table(spark, sf_dir(sf), "silver_store")
    rebuilt = gold.gold_rebuild(silver, T)
    state = rebuilt.where(F.col("table") == "gold_estado")
    assert_same(state, duck(sf_dir(sf)), REBUILD_STATE_SQL,
                ["periodo_inicio", "periodo_fim", "uf", "total_contratacoes", "valor_total", "orgaos_distintos"])
    n = silver.count()
    dated = state.agg(F.sum("total_contratacoes")).first()[0]
    for table in ["gold_area_de_servico", "gold_faixa_de_valor", "gold_situacao"]:
        assert rebuilt.where(F.col("table") == table).agg(F.sum("total_contratacoes")).first()[0] == dated
    assert rebuilt.where(F.col("table") == "gold_por_mes").agg(F.sum("total_contratacoes")).first()[0] == n
