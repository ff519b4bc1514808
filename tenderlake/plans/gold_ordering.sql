-- Reading position of each Gold row within its table.
WITH base AS (
  SELECT uf, ramo_mei, situacao_nome, cnpj_orgao,
         CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v,
         TRY_CAST(ano_compra AS INTEGER) AS ano,
         CAST(month(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
              '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS mes
  FROM silver_store),
banded AS (
  SELECT *, CASE WHEN v IS NULL THEN 'Sem valor informado' WHEN v <= 17600 THEN 'Ate R$17.600'
                 WHEN v <= 80000 THEN 'R$17.601 a R$80.000' WHEN v <= 500000 THEN 'R$80.001 a R$500.000'
                 ELSE 'Acima de R$500.000' END AS faixa_valor
  FROM base),
sector AS (SELECT uf, ramo_mei, count(*) AS n FROM banded GROUP BY ALL),
state AS (SELECT uf, count(*) AS n FROM banded GROUP BY ALL),
band AS (SELECT uf, faixa_valor, count(*) AS n FROM banded GROUP BY ALL),
status AS (SELECT uf, situacao_nome, count(*) AS n FROM banded GROUP BY ALL),
month AS (SELECT uf, ano, mes, count(*) AS n FROM banded GROUP BY ALL)
SELECT 'gold_area_de_servico' AS "table",
       row_number() OVER (ORDER BY uf ASC NULLS FIRST, n DESC, ramo_mei ASC NULLS FIRST) AS position,
       uf, CAST(NULL AS INTEGER) AS ano, CAST(NULL AS INTEGER) AS mes, ramo_mei,
       CAST(NULL AS VARCHAR) AS faixa_valor, CAST(NULL AS VARCHAR) AS situacao_nome, n AS total_contratacoes
FROM sector
UNION ALL
SELECT 'gold_situacao', row_number() OVER (ORDER BY uf ASC NULLS FIRST, n DESC, situacao_nome ASC NULLS FIRST),
       uf, NULL, NULL, NULL, NULL, situacao_nome, n FROM status
UNION ALL
SELECT 'gold_estado', row_number() OVER (ORDER BY n DESC, uf ASC NULLS FIRST), uf, NULL, NULL, NULL, NULL, NULL, n
FROM state
UNION ALL
SELECT 'gold_faixa_de_valor', row_number() OVER (ORDER BY uf ASC NULLS FIRST, faixa_valor ASC NULLS FIRST),
       uf, NULL, NULL, NULL, faixa_valor, NULL, n FROM band
UNION ALL
SELECT 'gold_por_mes', row_number() OVER (ORDER BY uf ASC NULLS FIRST, ano ASC NULLS FIRST, mes ASC NULLS FIRST),
       uf, ano, mes, NULL, NULL, NULL, n FROM month
