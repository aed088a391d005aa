SELECT count(*) AS total_companies, count(sent_timestamp) AS sent_companies,
       count(*) FILTER (sent_timestamp IS NULL) AS pending_companies,
       count(*) FILTER (timezone('UTC', sent_timestamp)::DATE = DATE '2024-01-30') AS sent_today,
       count(*) FILTER (status = 'failed') AS failed_emails,
       (SELECT count(*) FROM sent_emails) AS tracking_records,
       (SELECT count(*) FROM sent_emails WHERE timezone('UTC', sent_date)::DATE = DATE '2024-01-30') AS tracking_today,
       sent_companies = (SELECT count(*) FROM sent_emails) AS companies_tracking_match,
       sent_today = (SELECT count(*) FROM sent_emails WHERE timezone('UTC', sent_date)::DATE = DATE '2024-01-30')
           AS today_match
FROM companies
