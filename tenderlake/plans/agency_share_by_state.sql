-- Each agency's share of its state's notices and value, per purchase year and publication month.
WITH notices AS (
    SELECT uf, cnpj_orgao, TRY_CAST(ano_compra AS INTEGER) AS ano,
           CAST(month(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
                '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS mes,
           CASE WHEN NOT isnan(valor_total_estimado)
                THEN CAST(CAST(valor_total_estimado AS VARCHAR) AS DECIMAL(38,10)) END AS v
    FROM silver_store),
months AS (SELECT uf, ano, mes, count(*) AS n, coalesce(sum(v), 0) AS v FROM notices GROUP BY ALL),
agencies AS (SELECT uf, ano, mes, cnpj_orgao, count(*) AS n, coalesce(sum(v), 0) AS v FROM notices GROUP BY ALL)
SELECT a.uf, a.ano, a.mes, a.cnpj_orgao, a.n AS total_contratacoes, CAST(round(a.v, 2) AS DOUBLE) AS valor_total,
       a.n / m.n AS share_contratacoes,
       CASE WHEN m.v <> 0 THEN CAST(a.v AS DOUBLE) / CAST(m.v AS DOUBLE) END AS share_valor
FROM agencies a JOIN months m
  ON a.uf IS NOT DISTINCT FROM m.uf AND a.ano IS NOT DISTINCT FROM m.ano AND a.mes IS NOT DISTINCT FROM m.mes
