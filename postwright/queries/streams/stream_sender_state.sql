SELECT sender_email, max(ts) AS last_seen, max(ts) FILTER (exhausted) AS last_exhausted_at,
       last_exhausted_at + INTERVAL 24 HOURS AS blocked_until,
       coalesce(blocked_until > TIMESTAMPTZ '2024-01-30 23:59:59+00', false) AS blocked
FROM send_outcomes GROUP BY 1
