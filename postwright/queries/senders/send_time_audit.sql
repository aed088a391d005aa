WITH local AS (
    SELECT isodow(timezone('Asia/Kolkata', date_sent))::INT AS weekday,
           hour(timezone('Asia/Kolkata', date_sent)) AS hour, status
    FROM send_log WHERE date_sent IS NOT NULL
)
SELECT weekday,
       CASE WHEN weekday <= 5 AND hour IN (9, 10, 14, 15) OR weekday > 5 AND hour IN (10, 11) THEN 'optimal'
            WHEN hour < 8 OR hour >= 18 THEN 'avoid' ELSE 'neutral' END AS time_label,
       weekday BETWEEN 2 AND 4 AS best_day, count(*) AS sends, count(*) FILTER (status = 'success') AS successful
FROM local GROUP BY ALL
