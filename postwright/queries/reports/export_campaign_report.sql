SELECT coalesce(company_name, '') AS company_name, coalesce(hr_email, '') AS hr_email,
       '2024-01-30 23:59:59' AS sent_timestamp
FROM sent_emails WHERE campaign_id = (SELECT id FROM campaigns WHERE name = 'default')
