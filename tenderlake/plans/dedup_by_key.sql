-- Last-arrived record per non-blank notice id.
SELECT numeroControlePNCP AS numero_controle_pncp, r.arrival_seq, r.batch_id, r.situacao_nome, r.valor_total_estimado
FROM (
  SELECT numeroControlePNCP,
         arg_max({'arrival_seq': arrival_seq, 'batch_id': batch_id, 'situacao_nome': situacaoCompraNome,
                  'valor_total_estimado': CASE WHEN isnan(valorTotalEstimado) THEN NULL ELSE valorTotalEstimado END},
                 arrival_seq) AS r
  FROM notice_records
  WHERE regexp_replace(numeroControlePNCP, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY numeroControlePNCP)
