WITH totals AS (
    SELECT campaign_id AS id, count(*) AS n, count(*) FILTER (status = 'sent') AS sent,
           count(*) FILTER (status = 'failed') AS failed
    FROM sent_emails WHERE campaign_id IN (SELECT id FROM campaigns WHERE status = 'active') GROUP BY 1
)
SELECT *, false AS closed FROM campaigns ANTI JOIN totals USING (id)
UNION ALL
SELECT id, name, template_used, start_date, TIMESTAMPTZ '2024-01-30 23:59:59+00', total_companies,
       sent, failed, sent / n * 100, 'completed', true
FROM campaigns JOIN totals USING (id)
