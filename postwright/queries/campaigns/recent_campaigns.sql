SELECT (row_number() OVER (ORDER BY start_date DESC NULLS LAST, id DESC))::INT AS place,
       name, start_date, total_sent, success_rate
FROM campaigns WHERE status = 'completed' QUALIFY place <= 5
