-- First matching sector rule of each raw description (plain substrings of the lower-cased text).
SELECT arrival_seq, objetoCompra AS objeto_compra,
       CASE
         WHEN contains(lower(objetoCompra), 'obra') OR contains(lower(objetoCompra), 'constru')
           OR contains(lower(objetoCompra), 'reforma') OR contains(lower(objetoCompra), 'paviment')
           OR contains(lower(objetoCompra), 'calçament') OR contains(lower(objetoCompra), 'edificaç') THEN 'Obras'
         WHEN contains(lower(objetoCompra), 'software') OR contains(lower(objetoCompra), 'sistema')
           OR contains(lower(objetoCompra), 'tecnologia') OR contains(lower(objetoCompra), 'informátic')
           OR contains(lower(objetoCompra), 'ti ') OR contains(lower(objetoCompra), 'suporte técnico')
           OR contains(lower(objetoCompra), 'hardware') THEN 'TI'
         WHEN contains(lower(objetoCompra), 'serviç') OR contains(lower(objetoCompra), 'manutenç')
           OR contains(lower(objetoCompra), 'limpeza') OR contains(lower(objetoCompra), 'vigilânc')
           OR contains(lower(objetoCompra), 'conservaç') OR contains(lower(objetoCompra), 'lavanderia')
           OR contains(lower(objetoCompra), 'portaria') OR contains(lower(objetoCompra), 'copeira') THEN 'Serviços'
         WHEN contains(lower(objetoCompra), 'aquisiç') OR contains(lower(objetoCompra), 'forneciment')
           OR contains(lower(objetoCompra), 'material') OR contains(lower(objetoCompra), 'equipament')
           OR contains(lower(objetoCompra), 'produto') OR contains(lower(objetoCompra), 'compra')
           OR contains(lower(objetoCompra), 'item') OR contains(lower(objetoCompra), 'insumo') THEN 'Compras'
         ELSE 'Outros'
       END AS ramo_mei
FROM notice_records
