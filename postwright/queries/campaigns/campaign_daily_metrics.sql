WITH days AS (
    SELECT campaign_id, timezone('UTC', sent_date)::DATE AS metric_date,
           count(*) FILTER (status = 'sent') AS emails_sent, count(*) FILTER (status = 'failed') AS emails_failed,
           emails_failed / count(*) * 100 AS bounce_rate,
           (epoch_us(max(sent_date)) - epoch_us(min(sent_date))) / 1e6 / greatest(count(*) - 1, 1) AS avg_send_time
    FROM sent_emails WHERE sent_date IS NOT NULL AND campaign_id IN (SELECT id FROM campaigns) GROUP BY 1, 2
)
SELECT *, (sum(emails_sent) OVER (PARTITION BY campaign_id ORDER BY metric_date))::BIGINT AS sent_to_date FROM days
