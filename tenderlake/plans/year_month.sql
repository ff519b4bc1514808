-- Purchase year and publication month of every Silver row.
SELECT numero_controle_pncp, TRY_CAST(ano_compra AS INTEGER) AS ano,
       CAST(month(try_strptime(nullif(regexp_extract(data_publicacao_pncp,
            '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d')) AS INTEGER) AS mes
FROM silver_store
