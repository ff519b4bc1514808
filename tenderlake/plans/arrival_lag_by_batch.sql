-- Per batch: rows on time, late and very late against their publication day.
SELECT batch_id, count(*) AS received,
       count(*) FILTER (WHERE lag IS NULL) AS undated,
       count(*) FILTER (WHERE lag <= 0) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS late,
       count(*) FILTER (WHERE lag > 7) AS very_late,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT batch_id,
             date_diff('day',
                       CAST(try_strptime(nullif(regexp_extract(dataPublicacaoPncp,
                            '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?: *\z|[T ])', 1), ''), '%Y-%m-%d') AS DATE),
                       CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE)) AS lag
      FROM notice_records)
GROUP BY batch_id
