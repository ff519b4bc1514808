-- Values more than 50 times above or below the median of their method and sector.
WITH notices AS (
  SELECT numero_controle_pncp, uf, modalidade_id, ramo_mei, valor_total_estimado FROM silver_store
  WHERE valor_total_estimado > 0 AND isfinite(valor_total_estimado)),
typical AS (
  SELECT modalidade_id, ramo_mei, median(valor_total_estimado) AS typical_value FROM notices GROUP BY ALL),
states AS (
  SELECT uf, CAST(sum(CAST(CAST(valor_total_estimado AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE) AS total
  FROM silver_store WHERE isfinite(valor_total_estimado) GROUP BY uf)
SELECT n.*, typical_value, valor_total_estimado / typical_value AS ratio, valor_total_estimado / nullif(total, 0) AS share_valor
FROM notices n
JOIN typical t ON n.modalidade_id IS NOT DISTINCT FROM t.modalidade_id AND n.ramo_mei IS NOT DISTINCT FROM t.ramo_mei
JOIN states s ON n.uf IS NOT DISTINCT FROM s.uf
WHERE valor_total_estimado > 50 * typical_value OR typical_value > 50 * valor_total_estimado
