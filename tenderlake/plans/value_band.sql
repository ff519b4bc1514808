-- Value band of each raw estimated value.
SELECT arrival_seq, v AS valor_total_estimado,
       CASE WHEN v IS NULL THEN 'Sem valor informado'
            WHEN v <= 17600 THEN 'Ate R$17.600'
            WHEN v <= 80000 THEN 'R$17.601 a R$80.000'
            WHEN v <= 500000 THEN 'R$80.001 a R$500.000'
            ELSE 'Acima de R$500.000' END AS faixa_valor
FROM (SELECT arrival_seq, CASE WHEN isnan(valorTotalEstimado) THEN NULL ELSE valorTotalEstimado END AS v
      FROM notice_records)
