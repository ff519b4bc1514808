-- Notices of one agency and wording that follow a revoked or annulled one within 90 days, with the notices before them.
WITH notices AS (
  SELECT numero_controle_pncp, cnpj_orgao, situacao_id,
         CASE WHEN isnan(valor_total_estimado) THEN NULL ELSE valor_total_estimado END AS valor_total_estimado,
         trim(regexp_replace(lower(nfc_normalize(objeto_compra)), '[\s\p{Z}]+', ' ', 'g')) AS wording,
         CAST(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
              '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS dia
  FROM silver_store),
linked AS (
  SELECT *, coalesce(lag(situacao_id) OVER purchase IN (2, 3) AND dia - lag(dia) OVER purchase <= 90, false) AS again
  FROM notices WHERE cnpj_orgao IS NOT NULL AND dia IS NOT NULL AND wording <> ''
  WINDOW purchase AS (PARTITION BY cnpj_orgao, wording ORDER BY dia, numero_controle_pncp)),
chains AS (
  SELECT *, sum(CASE WHEN again THEN 0 ELSE 1 END) OVER (PARTITION BY cnpj_orgao, wording ORDER BY dia, numero_controle_pncp) AS chain
  FROM linked)
SELECT numero_controle_pncp, first(numero_controle_pncp) OVER attempts AS chain_id, CAST(row_number() OVER attempts AS INTEGER) AS attempt,
       row_number() OVER attempts = count(*) OVER whole AS is_last, dia, situacao_id, valor_total_estimado
FROM chains
WINDOW attempts AS (PARTITION BY cnpj_orgao, wording, chain ORDER BY dia, numero_controle_pncp), whole AS (PARTITION BY cnpj_orgao, wording, chain)
QUALIFY count(*) OVER whole > 1
