WITH local AS (
    SELECT id, sent_date, timezone('Asia/Kolkata', sent_date) AS wall FROM sent_emails
), days AS (
    SELECT id, sent_date, wall::DATE + (wall::TIME >= TIME '14:30')::INT AS day FROM local
)
SELECT id, timezone('Asia/Kolkata', day + TIME '14:30') AS next_daily_slot,
       timezone('Asia/Kolkata', day + CASE isodow(day) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END + TIME '14:30')
           AS next_weekday_slot,
       (epoch_us(next_weekday_slot) - epoch_us(sent_date)) // 1000000 AS wait_seconds
FROM days
