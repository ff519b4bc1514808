-- Stored notices whose sector label differs from the default rules.
SELECT * FROM (
  SELECT numero_controle_pncp, objeto_compra, ramo_mei AS old_ramo_mei,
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
         END AS new_ramo_mei
  FROM silver_store)
WHERE old_ramo_mei IS DISTINCT FROM new_ramo_mei
