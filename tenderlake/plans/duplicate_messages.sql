-- (key, value) pairs carried more than once.
SELECT msg_key, msg_value, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM notice_messages GROUP BY msg_key, msg_value HAVING count(*) > 1
