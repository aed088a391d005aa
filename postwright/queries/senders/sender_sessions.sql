WITH gaps AS (
    SELECT *, row_number() OVER by_time AS serial, epoch_us(date_sent) - epoch_us(lag(date_sent) OVER by_time) AS gap
    FROM (SELECT DISTINCT * FROM send_log WHERE sender_email IS NOT NULL AND date_sent IS NOT NULL)
    WINDOW by_time AS (PARTITION BY sender_email ORDER BY date_sent, recipient_email, status, company_name)
), sessions AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY sender_email ORDER BY serial) AS session FROM gaps
), accounts AS (
    SELECT * FROM sender_accounts QUALIFY row_number() OVER (PARTITION BY sender_email ORDER BY pos) = 1
)
SELECT sender_email, min(date_sent) AS session_start, max(date_sent) AS session_end, count(*) AS sends,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (gap <= 1800e6 AND gap < coalesce(batch_delay, 20) * 1e6) AS rushed
FROM sessions LEFT JOIN accounts USING (sender_email) GROUP BY sender_email, session
