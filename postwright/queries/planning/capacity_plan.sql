WITH backlog AS (
    SELECT 'industry' AS scope, coalesce(industry, '') AS industry, count(*) FILTER (sent_timestamp IS NULL) AS pending
    FROM companies GROUP BY 2
    UNION ALL SELECT 'all', '', count(*) FILTER (sent_timestamp IS NULL) FROM companies
)
SELECT scope, industry, pending, 400::BIGINT AS safe_daily_limit, (pending + 399) // 400 AS days_needed,
       CASE WHEN pending = 0 THEN 0 ELSE pending // days_needed END AS emails_per_day,
       greatest(1, least(50, emails_per_day // 4)) AS batch_size,
       (emails_per_day + batch_size - 1) // batch_size AS batches_per_day,
       CASE WHEN batches_per_day > 1 THEN 480 // (batches_per_day - 1) ELSE 0 END AS gap_minutes,
       DATE '2024-01-30' + greatest(days_needed - 1, 0)::INT AS estimated_completion
FROM backlog
