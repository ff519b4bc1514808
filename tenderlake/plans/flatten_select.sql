-- Raw rows flattened to the thirteen Silver columns, NaN values as null.
SELECT arrival_seq,
       numeroControlePNCP AS numero_controle_pncp,
       orgaoEntidade.cnpj AS cnpj_orgao,
       orgaoEntidade.razaoSocial AS razao_social,
       unidadeOrgao.municipioNome AS municipio_nome,
       unidadeOrgao.ufSigla AS uf,
       dataPublicacaoPncp AS data_publicacao_pncp,
       anoCompra AS ano_compra,
       objetoCompra AS objeto_compra,
       modalidadeId AS modalidade_id,
       modalidadeNome AS modalidade_nome,
       situacaoCompraId AS situacao_id,
       situacaoCompraNome AS situacao_nome,
       CASE WHEN isnan(valorTotalEstimado) THEN NULL ELSE valorTotalEstimado END AS valor_total_estimado
FROM notice_records
