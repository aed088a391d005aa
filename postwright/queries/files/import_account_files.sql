WITH documents AS (
    SELECT path, try(decode(content)::JSON) AS document FROM data_files WHERE kind = 'accounts'
), lists AS (
    SELECT path, json_extract(document, '$.email_accounts[*]') AS accounts FROM documents
), listed AS (
    SELECT path, generate_subscripts(accounts, 1) - 1 AS pos, unnest(accounts) AS account FROM lists
)
SELECT path, pos::INT AS pos, account ->> 'id' AS id, account ->> 'sender_email' AS sender_email,
       account ->> 'smtp_server' AS smtp_server, (account ->> 'smtp_port')::INT AS smtp_port,
       (account ->> 'use_tls')::BOOLEAN AS use_tls, (account -> 'daily_limit_range')::INT[] AS daily_limit_range,
       (account ->> 'batch_delay')::INT AS batch_delay, (account ->> 'max_retries')::INT AS max_retries,
       (account ->> 'enabled')::BOOLEAN AS enabled
FROM listed
