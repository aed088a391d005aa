SELECT sender_email, timezone('UTC', date_sent)::DATE AS day,
       count(*) AS sends, count(*) FILTER (status = 'failed') AS failed
FROM send_log WHERE sender_email IS NOT NULL AND date_sent IS NOT NULL GROUP BY ALL
