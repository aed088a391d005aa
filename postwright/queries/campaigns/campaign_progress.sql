WITH counted AS (
    SELECT id AS campaign_id, name, (SELECT count(*) FROM sent_emails AS l WHERE l.campaign_id = c.id) AS done,
           coalesce(total_companies, 0) AS total,
           (epoch_us(TIMESTAMPTZ '2024-01-30 23:59:59+00') - epoch_us(start_date)) // 1000000 AS elapsed_seconds
    FROM campaigns AS c
)
SELECT campaign_id, name, done, total, done / nullif(total, 0) * 100 AS percent_done, elapsed_seconds,
       (elapsed_seconds::HUGEINT * (nullif(total, 0) - done) // nullif(done, 0))::BIGINT AS remaining_seconds
FROM counted
