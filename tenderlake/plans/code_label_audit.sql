-- Names each method and status code carries, with the number of distinct names per code.
WITH pairs AS (
  SELECT 'modalidade' AS kind, modalidade_id AS code, modalidade_nome AS name FROM silver_store
  UNION ALL
  SELECT 'situacao', situacao_id, situacao_nome FROM silver_store),
counted AS (SELECT kind, code, name, count(*) AS rows FROM pairs GROUP BY kind, code, name),
per_code AS (SELECT kind, code, count(DISTINCT name) AS names_for_code FROM pairs GROUP BY kind, code)
SELECT c.kind, c.code, c.name, c.rows, p.names_for_code
FROM counted c JOIN per_code p ON c.kind = p.kind AND c.code IS NOT DISTINCT FROM p.code
