SELECT 'recent' AS section, (row_number() OVER (ORDER BY start_date DESC NULLS LAST, id DESC))::INT AS place,
       name AS campaign_name,
       coalesce(strftime(timezone('UTC', start_date), '%Y-%m-%d %H:%M:%S'), 'Unknown') AS started,
       coalesce(total_sent, 0) AS total_sent, printf('%.2f%%', coalesce(success_rate, 0)) AS success_rate
FROM campaigns WHERE status = 'completed' QUALIFY place <= 5
UNION ALL
SELECT 'overall', 1, NULL, NULL, count(*),
       printf('%.2f%%', count(*) FILTER (status = 'sent') / greatest(count(*), 1) * 100)
FROM sent_emails
