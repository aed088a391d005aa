SELECT pos, sender_email,
       EXISTS (SELECT 1 FROM exhausted_senders AS e
               WHERE e.sender_email = a.sender_email
                 AND exhausted_at > TIMESTAMPTZ '2024-01-29 23:59:59+00') AS exhausted,
       (SELECT count(*) FROM send_log AS l
        WHERE l.sender_email = a.sender_email AND timezone('UTC', date_sent)::DATE = DATE '2024-01-30') AS sent_today
FROM sender_accounts AS a
