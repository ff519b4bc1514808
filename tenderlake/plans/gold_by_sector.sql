-- Count, exact total and maximum value per state and stored sector.
SELECT '20261015' AS periodo_inicio, '20261015' AS periodo_fim, uf, ramo_mei,
       count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       CAST(round(coalesce(CAST(CAST(max(v) AS VARCHAR) AS DECIMAL(38,10)), 0), 2) AS DOUBLE) AS valor_maximo,
       getvariable('run_time') AS data_atualizacao
FROM (SELECT uf, ramo_mei, CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
GROUP BY uf, ramo_mei
