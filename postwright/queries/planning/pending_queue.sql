SELECT id, company_name, hr_email, coalesce(nullif(position, ''), 'Software Engineer') AS position,
       row_number() OVER (ORDER BY id) - 1 AS queue_no
FROM companies WHERE sent_timestamp IS NULL
