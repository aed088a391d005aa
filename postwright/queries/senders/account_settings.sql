SELECT pos, sender_email, coalesce(smtp_server, 'smtp.bigmail.example') AS smtp_server,
       coalesce(smtp_port, 587) AS smtp_port, coalesce(use_tls, true) AS use_tls,
       coalesce(batch_delay, 20) AS batch_delay, coalesce(max_retries, 2) AS max_retries,
       CASE WHEN regexp_matches(lower(sender_email), '@(gmail\.com|bigmail\.example)$') THEN 500
            WHEN regexp_matches(lower(sender_email), '@(outlook\.com|hotmail\.com|postbox\.example)$') THEN 300
            ELSE 100 END AS daily_limit
FROM sender_accounts WHERE enabled IS NOT false
