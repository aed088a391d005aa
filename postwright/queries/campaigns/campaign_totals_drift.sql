SELECT c.id AS campaign_id, c.total_sent AS stored_sent, c.total_failed AS stored_failed,
       count(*) FILTER (l.status = 'sent') AS ledger_sent, count(*) FILTER (l.status = 'failed') AS ledger_failed,
       count(*) FILTER (sent_date > end_date) AS rows_after_end,
       coalesce(stored_sent = ledger_sent AND stored_failed = ledger_failed, false) AS agrees
FROM campaigns AS c LEFT JOIN sent_emails AS l ON l.campaign_id = c.id
WHERE c.status = 'completed' GROUP BY 1, 2, 3
