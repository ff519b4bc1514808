-- Raw rows whose publication date (date prefix of the text) is 2026-10-15.
SELECT arrival_seq, numeroControlePNCP, dataPublicacaoPncp
FROM notice_records
WHERE try_strptime(nullif(regexp_extract(dataPublicacaoPncp, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''),
                   '%Y-%m-%d') BETWEEN DATE '2026-10-15' AND DATE '2026-10-15'
