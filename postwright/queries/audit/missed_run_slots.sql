WITH lines AS (
    SELECT log_file, line_no, kind, substr(line, 23) AS rest,
           CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - ')
                THEN timezone('Asia/Kolkata', try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM audit_lines
), local AS (
    SELECT log_file, timezone('Asia/Kolkata', ts) AS wall, rest FROM lines WHERE kind = 'run' AND ts IS NOT NULL
), dates AS (
    SELECT log_file, unnest(generate_series(min(wall)::DATE, max(wall)::DATE, INTERVAL 1 DAY))::DATE AS slot_date
    FROM local GROUP BY 1
), starts AS (
    SELECT log_file, wall::DATE AS slot_date, min(date_diff('second', TIME '14:30', wall::TIME)) AS delay_seconds
    FROM local WHERE rest = 'Campaign STARTED' AND wall::TIME >= TIME '14:30' GROUP BY ALL
)
SELECT log_file, slot_date, delay_seconds,
       CASE WHEN delay_seconds < 60 THEN 'on_time' WHEN delay_seconds >= 60 THEN 'late' ELSE 'missed' END AS verdict
FROM dates LEFT JOIN starts USING (log_file, slot_date) WHERE isodow(slot_date) <= 5
