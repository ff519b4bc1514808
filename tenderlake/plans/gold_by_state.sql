-- Count, exact total and exact distinct agencies per state.
SELECT '20261015' AS periodo_inicio, '20261015' AS periodo_fim, uf,
       count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       count(DISTINCT cnpj_orgao) AS orgaos_distintos,
       getvariable('run_time') AS data_atualizacao
FROM (SELECT uf, cnpj_orgao, CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
GROUP BY uf
