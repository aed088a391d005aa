SELECT template_used AS template, count(*) AS total_sent, count(*) FILTER (status = 'sent') AS successful,
       count(*) FILTER (status = 'failed') AS failed, successful / total_sent * 100 AS success_rate
FROM sent_emails WHERE template_used IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
