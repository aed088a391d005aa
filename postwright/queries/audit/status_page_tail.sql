WITH tails AS (
    SELECT * FROM audit_lines WHERE kind = 'run'
    QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY line_no DESC) <= 10
)
SELECT log_file, (row_number() OVER (PARTITION BY log_file ORDER BY line_no))::INT AS place, line_no, line FROM tails
