-- Waivers up to 80,000 whose agency and sector published more than that in the 30 days up to their own.
WITH small AS (
    SELECT numero_controle_pncp, cnpj_orgao, ramo_mei, valor_total_estimado,
           CAST(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
                '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS dia
    FROM silver_store
    WHERE modalidade_id = 8 AND cnpj_orgao IS NOT NULL AND valor_total_estimado > 0 AND valor_total_estimado <= 80000)
SELECT a.numero_controle_pncp, a.cnpj_orgao, a.ramo_mei, a.dia, a.valor_total_estimado, count(*) AS window_notices,
       CAST(round(sum(CAST(CAST(b.valor_total_estimado AS VARCHAR) AS DECIMAL(38,10))), 2) AS DOUBLE) AS window_value
FROM small a JOIN small b
  ON a.cnpj_orgao = b.cnpj_orgao AND a.ramo_mei IS NOT DISTINCT FROM b.ramo_mei AND b.dia BETWEEN a.dia - 29 AND a.dia
GROUP BY ALL
HAVING sum(CAST(CAST(b.valor_total_estimado AS VARCHAR) AS DECIMAL(38,10))) > 80000
