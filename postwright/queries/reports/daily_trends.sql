SELECT timezone('UTC', sent_date)::DATE AS day, count(*) AS total_sent, count(*) FILTER (status = 'sent') AS successful,
       count(*) FILTER (status = 'failed') AS failed, successful / total_sent * 100 AS success_rate
FROM sent_emails WHERE sent_date >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
GROUP BY 1 ORDER BY 1 DESC
