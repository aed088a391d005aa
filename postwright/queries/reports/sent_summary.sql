SELECT count(*) FILTER (status = 'sent') AS total_sent,
       count(*) FILTER (status = 'sent' AND timezone('UTC', sent_timestamp)::DATE = DATE '2024-01-30') AS sent_today,
       count(*) FILTER (status = 'failed') AS failed_count, max(sent_timestamp) FILTER (status = 'sent') AS last_sent
FROM companies
