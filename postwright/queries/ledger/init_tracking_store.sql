SELECT 'sent_emails' AS table_name,
       ['campaign_id', 'company_id', 'company_name', 'error_message', 'hr_email', 'id', 'is_followup',
        'sent_date', 'status', 'template_used'] AS column_names,
       count(*) AS row_count, max(id) AS max_id,
       min(timezone('UTC', sent_date)::DATE) AS first_day, max(timezone('UTC', sent_date)::DATE) AS last_day
FROM sent_emails
UNION ALL
SELECT 'campaigns',
       ['end_date', 'id', 'name', 'start_date', 'status', 'success_rate', 'template_used', 'total_companies',
        'total_failed', 'total_sent'],
       count(*), max(id), min(timezone('UTC', start_date)::DATE), max(timezone('UTC', start_date)::DATE)
FROM campaigns
UNION ALL
SELECT 'scheduled_campaigns',
       ['config_json', 'created_date', 'id', 'name', 'scheduled_time', 'status', 'template_used'], 0, NULL, NULL, NULL
UNION ALL
SELECT 'performance_metrics',
       ['avg_send_time', 'bounce_rate', 'campaign_id', 'emails_failed', 'emails_sent', 'id', 'metric_date'],
       0, NULL, NULL, NULL
