WITH days AS (
    SELECT sender_email, timezone('UTC', date_sent)::DATE AS day, count(*) AS sends,
           list(date_sent ORDER BY date_sent) AS times,
           CASE WHEN regexp_matches(lower(sender_email), '@(gmail\.com|bigmail\.example)$') THEN 500
                WHEN regexp_matches(lower(sender_email), '@(outlook\.com|hotmail\.com|postbox\.example)$') THEN 300
                ELSE 100 END AS daily_limit
    FROM send_log WHERE sender_email IS NOT NULL AND date_sent IS NOT NULL GROUP BY 1, 2
)
SELECT sender_email, day, sends, daily_limit,
       CASE WHEN sends > daily_limit THEN 'over' WHEN sends > 0.8 * daily_limit THEN 'near'
            ELSE 'safe' END AS usage_level,
       times[daily_limit + 1] AS broken_at,
       (sum(sends) OVER (PARTITION BY sender_email ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS sends_7d
FROM days
