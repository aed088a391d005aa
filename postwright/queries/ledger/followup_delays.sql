SELECT f.id, f.company_id, f.sent_date, o.id AS original_id,
       (epoch_us(f.sent_date) - epoch_us(o.sent_date)) // 1000000 AS delay_seconds
FROM (SELECT * FROM sent_emails WHERE is_followup) AS f
ASOF LEFT JOIN (
    SELECT company_id, sent_date, max(id) AS id FROM sent_emails
    WHERE status = 'sent' AND is_followup IS NOT true GROUP BY ALL
) AS o ON o.company_id = f.company_id AND f.sent_date > o.sent_date
