WITH counts AS (
    SELECT 'campaign' AS scope, name AS campaign_name, count(l.id) AS total_sent,
           count(*) FILTER (l.status = 'sent') AS total_successful,
           count(*) FILTER (l.status = 'failed') AS total_failed,
           count(*) FILTER (is_followup) AS total_followups, 1 AS total_campaigns
    FROM campaigns LEFT JOIN sent_emails AS l ON campaign_id = campaigns.id GROUP BY name
    UNION ALL
    SELECT 'all', '', count(*), count(*) FILTER (status = 'sent'), count(*) FILTER (status = 'failed'),
           count(*) FILTER (is_followup), (SELECT count(*) FROM campaigns)
    FROM sent_emails
)
SELECT * EXCLUDE (total_campaigns), total_successful / greatest(total_sent, 1) * 100 AS success_rate, total_campaigns
FROM counts
