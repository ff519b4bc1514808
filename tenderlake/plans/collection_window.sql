-- The one-day window each run request resolves to.
WITH r AS (
  SELECT run_id, ano, mes, dia, requested_at,
         (ano IS NOT NULL AND ano NOT BETWEEN 2020 AND 2100) OR (mes IS NOT NULL AND mes NOT BETWEEN 1 AND 12)
           OR (dia IS NOT NULL AND dia NOT BETWEEN 1 AND 31) AS out_of_bounds,
         ano IS NOT NULL AND mes IS NOT NULL AND dia IS NOT NULL AS all_given,
         try_strptime(format('{:04d}-{:02d}-{:02d}', ano, mes, dia), '%Y-%m-%d') AS given
  FROM run_params),
s AS (
  SELECT run_id,
         CASE WHEN out_of_bounds OR (all_given AND given IS NULL) THEN 'rejected'
              WHEN all_given THEN 'given' ELSE 'today' END AS status,
         given, requested_at
  FROM r)
SELECT run_id,
       CASE status WHEN 'rejected' THEN NULL WHEN 'given' THEN strftime(given, '%Y%m%d')
            ELSE strftime(timezone('UTC', requested_at), '%Y%m%d') END AS data_inicial,
       CASE status WHEN 'rejected' THEN NULL WHEN 'given' THEN strftime(given, '%Y%m%d')
            ELSE strftime(timezone('UTC', requested_at), '%Y%m%d') END AS data_final,
       status
FROM s
