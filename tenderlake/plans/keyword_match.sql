-- Whether each raw description contains any construction keyword.
SELECT arrival_seq, objetoCompra AS objeto_compra,
       coalesce(contains(lower(objetoCompra), 'obra') OR contains(lower(objetoCompra), 'constru')
                OR contains(lower(objetoCompra), 'reforma') OR contains(lower(objetoCompra), 'paviment')
                OR contains(lower(objetoCompra), 'calçament') OR contains(lower(objetoCompra), 'edificaç'), false) AS matched
FROM notice_records
