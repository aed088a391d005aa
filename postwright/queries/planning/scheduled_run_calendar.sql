WITH senders AS (
    SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS seat
    FROM sender_accounts WHERE sender_email IS NOT NULL AND enabled IS NOT false
), queue AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS k FROM companies WHERE sent_timestamp IS NULL
), days AS (
    SELECT DATE '2024-02-01' + unnest(range(7 + 2 * count(*) // 850))::INT AS day FROM queue
), runs AS (
    SELECT row_number() OVER (ORDER BY day) AS run_no, timezone('Asia/Kolkata', day + TIME '14:30') AS run_at
    FROM days WHERE isodow(day) <= 5
)
SELECT id AS company_id, run_no, run_at, (k % 850 + 1)::INT AS place, sender_email
FROM (SELECT *, k % 850 % (SELECT nullif(count(*), 0) FROM senders) AS seat FROM queue)
JOIN runs ON run_no = k // 850 + 1
LEFT JOIN senders USING (seat)
