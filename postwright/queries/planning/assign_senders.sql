WITH senders AS (
    SELECT pos, sender_email, row_number() OVER (ORDER BY pos) - 1 AS seat
    FROM sender_accounts
    WHERE sender_email IS NOT NULL AND enabled IS NOT false AND sender_email NOT IN (
        SELECT sender_email FROM exhausted_senders WHERE exhausted_at > TIMESTAMPTZ '2024-01-29 23:59:59+00')
), queue AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS queue_no FROM companies WHERE sent_timestamp IS NULL
)
SELECT id AS company_id, queue_no, company_name, hr_email,
       coalesce(nullif(position, ''), 'Software Engineer') AS position, pos AS sender_pos, sender_email
FROM queue JOIN senders ON seat = queue_no % (SELECT nullif(count(*), 0) FROM senders)
