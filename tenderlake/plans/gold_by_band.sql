-- Count and exact total per state and value band.
SELECT '20261015' AS periodo_inicio, '20261015' AS periodo_fim, uf,
       CASE WHEN v IS NULL THEN 'Sem valor informado'
            WHEN v <= 17600 THEN 'Ate R$17.600'
            WHEN v <= 80000 THEN 'R$17.601 a R$80.000'
            WHEN v <= 500000 THEN 'R$80.001 a R$500.000'
            ELSE 'Acima de R$500.000' END AS faixa_valor,
       count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       getvariable('run_time') AS data_atualizacao
FROM (SELECT uf, CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
GROUP BY ALL
