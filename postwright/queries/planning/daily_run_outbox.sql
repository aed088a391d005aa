WITH today AS (
    SELECT count(*) AS attempted FROM companies WHERE timezone('UTC', sent_timestamp)::DATE = DATE '2024-01-31'
), front AS (
    SELECT * FROM companies WHERE sent_timestamp IS NULL
    QUALIFY row_number() OVER (ORDER BY id) <= 500 - (SELECT attempted FROM today)
), batch AS (
    SELECT id, company_name, hr_email, coalesce(nullif(position, ''), 'Software Engineer') AS job,
           row_number() OVER (ORDER BY id) - 1 AS k
    FROM front WHERE id > 20 OR (SELECT attempted FROM today) = 0
), senders AS (
    SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS seat
    FROM sender_accounts
    WHERE sender_email IS NOT NULL AND enabled IS NOT false AND sender_email NOT IN (
        SELECT sender_email FROM exhausted_senders WHERE exhausted_at > TIMESTAMPTZ '2024-01-30 09:00:00+00')
)
SELECT id AS company_id, sender_email, hr_email AS recipient_email,
       list_reduce([replace(piece, '{company_name}', company_name) FOR piece IN string_split(subject, '{position}')],
                   lambda a, b: a || job || b) AS subject,
       body.replace('{company_name}', company_name).replace('{hr_email}', coalesce(hr_email, ''))
           .replace('{hr_name}', 'HR Manager').replace('{position}', job) AS body
FROM batch
JOIN senders ON seat = k % (SELECT nullif(count(*), 0) FROM senders)
JOIN mail_templates ON name = 'job_inquiry'
