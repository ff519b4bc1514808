-- Count and exact total per state and status name.
SELECT '20261015' AS periodo_inicio, '20261015' AS periodo_fim, uf, situacao_nome,
       count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       getvariable('run_time') AS data_atualizacao
FROM (SELECT uf, situacao_nome, CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
GROUP BY uf, situacao_nome
