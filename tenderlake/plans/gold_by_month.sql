-- Monthly series: purchase year, publication month (date prefix of the text), per state.
SELECT uf, ano, mes,
       count(*) AS total_contratacoes,
       CAST(round(coalesce(sum(CAST(CAST(v AS VARCHAR) AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS valor_total,
       count(DISTINCT cnpj_orgao) AS orgaos_distintos,
       getvariable('run_time') AS data_atualizacao
FROM (SELECT uf, cnpj_orgao,
             TRY_CAST(ano_compra AS INTEGER) AS ano,
             CAST(month(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
                  '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS mes,
             CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS v
      FROM silver_store)
GROUP BY uf, ano, mes
