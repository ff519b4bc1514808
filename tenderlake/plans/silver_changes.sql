-- Inserted and changed notices of the batch with their old and new group keys.
WITH flat AS (
  SELECT arrival_seq, numeroControlePNCP AS numero_controle_pncp, orgaoEntidade.cnpj AS cnpj_orgao,
         orgaoEntidade.razaoSocial AS razao_social, unidadeOrgao.municipioNome AS municipio_nome,
         unidadeOrgao.ufSigla AS uf, dataPublicacaoPncp AS data_publicacao_pncp, anoCompra AS ano_compra,
         objetoCompra AS objeto_compra, modalidadeId AS modalidade_id, modalidadeNome AS modalidade_nome,
         situacaoCompraId AS situacao_id, situacaoCompraNome AS situacao_nome,
         CASE WHEN isnan(valorTotalEstimado) THEN NULL ELSE valorTotalEstimado END AS valor_total_estimado
  FROM notice_records
  WHERE regexp_replace(numeroControlePNCP, '^\s+|\s+$', '', 'g') <> ''),
latest AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY numero_controle_pncp ORDER BY arrival_seq DESC) = 1),
incoming AS (
  SELECT *,
         CASE
           WHEN contains(lower(objeto_compra), 'obra') OR contains(lower(objeto_compra), 'constru')
             OR contains(lower(objeto_compra), 'reforma') OR contains(lower(objeto_compra), 'paviment')
             OR contains(lower(objeto_compra), 'calçament') OR contains(lower(objeto_compra), 'edificaç') THEN 'Obras'
           WHEN contains(lower(objeto_compra), 'software') OR contains(lower(objeto_compra), 'sistema')
             OR contains(lower(objeto_compra), 'tecnologia') OR contains(lower(objeto_compra), 'informátic')
             OR contains(lower(objeto_compra), 'ti ') OR contains(lower(objeto_compra), 'suporte técnico')
             OR contains(lower(objeto_compra), 'hardware') THEN 'TI'
           WHEN contains(lower(objeto_compra), 'serviç') OR contains(lower(objeto_compra), 'manutenç')
             OR contains(lower(objeto_compra), 'limpeza') OR contains(lower(objeto_compra), 'vigilânc')
             OR contains(lower(objeto_compra), 'conservaç') OR contains(lower(objeto_compra), 'lavanderia')
             OR contains(lower(objeto_compra), 'portaria') OR contains(lower(objeto_compra), 'copeira') THEN 'Serviços'
           WHEN contains(lower(objeto_compra), 'aquisiç') OR contains(lower(objeto_compra), 'forneciment')
             OR contains(lower(objeto_compra), 'material') OR contains(lower(objeto_compra), 'equipament')
             OR contains(lower(objeto_compra), 'produto') OR contains(lower(objeto_compra), 'compra')
             OR contains(lower(objeto_compra), 'item') OR contains(lower(objeto_compra), 'insumo') THEN 'Compras'
           ELSE 'Outros'
         END AS ramo_mei
  FROM latest)
SELECT i.numero_controle_pncp,
       CASE WHEN s.numero_controle_pncp IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.uf AS old_uf, strftime(try_strptime(nullif(regexp_extract(s.data_publicacao_pncp, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d'), '%Y%m%d') AS old_dia, TRY_CAST(s.ano_compra AS INTEGER) AS old_ano,
       CAST(month(try_strptime(nullif(regexp_extract(s.data_publicacao_pncp, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS old_mes,
       i.uf AS new_uf, strftime(try_strptime(nullif(regexp_extract(i.data_publicacao_pncp, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d'), '%Y%m%d') AS new_dia, TRY_CAST(i.ano_compra AS INTEGER) AS new_ano,
       CAST(month(try_strptime(nullif(regexp_extract(i.data_publicacao_pncp, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS new_mes
FROM incoming i LEFT JOIN silver_store s ON i.numero_controle_pncp = s.numero_controle_pncp
WHERE s.numero_controle_pncp IS NULL OR (i.cnpj_orgao IS DISTINCT FROM s.cnpj_orgao OR i.razao_social IS DISTINCT FROM s.razao_social
        OR i.municipio_nome IS DISTINCT FROM s.municipio_nome OR i.uf IS DISTINCT FROM s.uf
        OR i.data_publicacao_pncp IS DISTINCT FROM s.data_publicacao_pncp OR i.ano_compra IS DISTINCT FROM s.ano_compra
        OR i.objeto_compra IS DISTINCT FROM s.objeto_compra OR i.modalidade_id IS DISTINCT FROM s.modalidade_id
        OR i.modalidade_nome IS DISTINCT FROM s.modalidade_nome OR i.situacao_id IS DISTINCT FROM s.situacao_id
        OR i.situacao_nome IS DISTINCT FROM s.situacao_nome
        OR i.valor_total_estimado IS DISTINCT FROM (CASE WHEN isnan(s.valor_total_estimado) THEN NULL ELSE s.valor_total_estimado END)
        OR i.ramo_mei IS DISTINCT FROM s.ramo_mei)
