SELECT id, row_number() OVER (ORDER BY sent_date DESC NULLS LAST, id DESC) AS place,
       CASE WHEN status = 'failed'
            THEN row_number() OVER (PARTITION BY status ORDER BY sent_date DESC NULLS LAST, id DESC)
       END AS failed_place,
       company_name, hr_email, sent_date, status, is_followup, error_message
FROM sent_emails WHERE campaign_id = (SELECT id FROM campaigns WHERE name = 'default')
