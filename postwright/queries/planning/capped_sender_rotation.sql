WITH queue AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place FROM companies WHERE sent_timestamp IS NULL
), senders AS (
    SELECT pos, sender_email,
           coalesce(daily_limit_range[1], 100) - (
               SELECT count(*) FROM send_log
               WHERE send_log.sender_email = account.sender_email
                 AND timezone('UTC', date_sent)::DATE = DATE '2024-01-30') AS allowance
    FROM sender_accounts AS account WHERE sender_email IS NOT NULL AND enabled IS NOT false
    QUALIFY row_number() OVER (PARTITION BY sender_email ORDER BY pos) = 1
), turns AS (
    SELECT pos, sender_email, unnest(generate_series(1, least(allowance, (SELECT count(*) FROM queue)))) AS turn
    FROM senders
), tickets AS (
    SELECT turn, sender_email, row_number() OVER (ORDER BY turn, pos) AS place FROM turns
)
SELECT id AS company_id, turn::INT AS round_no, sender_email FROM queue LEFT JOIN tickets USING (place)
