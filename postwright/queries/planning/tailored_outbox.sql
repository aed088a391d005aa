WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS k,
           CASE WHEN contains(lower(industry), 'technology') THEN ['I ship software', 'platforms']
                WHEN contains(lower(industry), 'finance') THEN ['I know payments', 'risk']
                ELSE ['I learn fast', 'engineering'] END AS wording
    FROM companies WHERE sent_timestamp IS NULL
), senders AS (
    SELECT sender_email, row_number() OVER (ORDER BY pos) - 1 AS seat
    FROM sender_accounts
    WHERE sender_email IS NOT NULL AND enabled IS NOT false AND sender_email NOT IN (
        SELECT sender_email FROM exhausted_senders WHERE exhausted_at > TIMESTAMPTZ '2024-01-30 09:00:00+00')
), messages AS (
    SELECT id, sender_email, hr_email,
           [part.replace('{company_name}', company_name)
                .replace('{hr_name}', 'HR Team')
                .replace('{hr_email}', coalesce(hr_email, ''))
                .replace('{industry}', coalesce(industry, 'your industry'))
                .replace('{location}', coalesce(location, 'your location'))
                .replace('{company_size}', coalesce(company_size, 'your organization'))
                .replace('{sender_name}', 'Nika Tolvane')
                .replace('{sender_role}', 'Analyst')
                .replace('{sender_experience}', '7 years')
                .replace('{sender_skills}', 'C++, R&D')
                .replace('{sender_location}', 'Available to relocate')
                .replace('{industry_note}', wording[1])
                .replace('{role_interest}', wording[2])
                .replace('{position}', coalesce(nullif(position, ''), 'Software Engineer'))
            FOR part IN [subject, body]] AS filled
    FROM queue
    JOIN senders ON seat = k % (SELECT nullif(count(*), 0) FROM senders)
    JOIN mail_templates ON name = 'industry_pitch'
)
SELECT id AS company_id, sender_email, hr_email AS recipient_email, filled[1] AS subject, filled[2] AS body
FROM messages
