SELECT l.id, (row_number() OVER (ORDER BY sent_date DESC NULLS LAST, l.id DESC))::INT AS place,
       company_name, hr_email, sent_date, l.status, is_followup, error_message, name AS campaign_name
FROM sent_emails AS l JOIN campaigns ON campaigns.id = campaign_id
QUALIFY place <= 1000
