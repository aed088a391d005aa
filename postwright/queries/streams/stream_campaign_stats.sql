WITH windowed AS (
    SELECT name AS campaign_name, l.status,
           to_timestamp((floor(epoch(sent_date) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM sent_emails AS l JOIN campaigns ON campaigns.id = campaign_id WHERE sent_date IS NOT NULL
)
SELECT campaign_name, window_start, count(*) AS total_sent, count(*) FILTER (status = 'sent') AS successful,
       count(*) FILTER (status = 'failed') AS failed, successful / total_sent * 100 AS success_rate
FROM windowed GROUP BY 1, 2
