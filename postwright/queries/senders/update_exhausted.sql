WITH hits AS (
    SELECT sender_email, exhausted_at AS hit FROM exhausted_senders
    UNION ALL SELECT sender_email, ts FROM send_outcomes WHERE exhausted
)
SELECT sender_email, max(hit) AS exhausted_at, max(hit) + INTERVAL 24 HOURS AS blocked_until
FROM hits GROUP BY 1 HAVING blocked_until > TIMESTAMPTZ '2024-01-30 23:59:59+00'
