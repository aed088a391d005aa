SELECT l.id, (row_number() OVER (ORDER BY sent_date DESC NULLS LAST, l.id DESC))::INT AS place,
       company_name, hr_email, error_message, sent_date, name AS campaign_name
FROM sent_emails AS l JOIN campaigns ON campaigns.id = campaign_id WHERE l.status = 'failed'
QUALIFY place <= 500
