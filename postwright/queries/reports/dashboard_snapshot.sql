WITH stamps AS (SELECT timezone('UTC', sent_timestamp)::DATE AS stamped FROM companies)
SELECT day, (SELECT count(*) FROM stamps WHERE stamped = day) AS attempts,
       (SELECT count(stamped) FROM stamps) AS total_attempted,
       (SELECT count(*) FROM stamps WHERE stamped IS NULL) AS total_pending,
       (SELECT count(*) FROM stamps WHERE stamped = DATE '2024-01-30') AS attempted_today
FROM (SELECT DATE '2024-01-21' + range::INT AS day FROM range(10)) ORDER BY day
