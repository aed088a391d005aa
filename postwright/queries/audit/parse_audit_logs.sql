WITH lines AS (
    SELECT log_file, line_no, kind, substr(line, 23) AS rest,
           CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - ')
                THEN timezone('Asia/Kolkata', try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM audit_lines
), judged AS (
    SELECT *, ts IS NOT NULL AND (kind <> 'login' OR regexp_matches(rest, ' - (SUCCESS|FAIL)$')) AS well_formed
    FROM lines
)
SELECT log_file, line_no, kind, well_formed, CASE WHEN well_formed THEN ts END AS ts,
       CASE WHEN well_formed AND kind <> 'login' THEN rest END AS message,
       CASE WHEN well_formed AND kind = 'login' THEN regexp_replace(rest, ' - (SUCCESS|FAIL)$', '') END AS username,
       CASE WHEN well_formed AND kind = 'login' THEN regexp_extract(rest, '(SUCCESS|FAIL)$') END AS result
FROM judged
