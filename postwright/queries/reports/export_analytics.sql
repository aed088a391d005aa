WITH labelled AS (
    SELECT 'email_details' AS dataset, name AS label, l.status
    FROM sent_emails AS l JOIN campaigns ON campaigns.id = campaign_id
    UNION ALL
    SELECT 'daily_trends', coalesce(timezone('UTC', sent_date)::DATE::VARCHAR, 'unknown'), status FROM sent_emails
    UNION ALL
    SELECT 'template_performance', template_used, status FROM sent_emails WHERE template_used IS NOT NULL
)
SELECT dataset, label, count(*) AS total_sent, count(*) FILTER (status = 'sent') AS successful,
       count(*) FILTER (status = 'failed') AS failed
FROM labelled GROUP BY ALL
UNION ALL
SELECT 'campaigns', name, total_sent, NULL, total_failed FROM campaigns
