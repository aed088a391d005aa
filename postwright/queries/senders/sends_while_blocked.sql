WITH hits AS (
    SELECT sender_email AS sender, exhausted_at AS hit FROM exhausted_senders
    UNION SELECT sender_email, ts FROM send_outcomes WHERE exhausted
)
SELECT message_id, sender_email, ts, success, hit AS blocked_since,
       (epoch_us(hit + INTERVAL 24 HOURS) - epoch_us(ts)) // 1000000 AS seconds_early
FROM (SELECT DISTINCT * FROM send_outcomes) ASOF JOIN hits ON sender = sender_email AND ts > hit
WHERE ts < hit + INTERVAL 24 HOURS
