WITH numbered AS (
    SELECT row_number() OVER (ORDER BY date_sent, sender_email NULLS FIRST, recipient_email NULLS FIRST,
                              status NULLS FIRST, company_name NULLS FIRST)
               - greatest(count(*) OVER () - 20, 0) AS place, *
    FROM send_log WHERE date_sent IS NOT NULL
)
SELECT * REPLACE (place::INT AS place) FROM numbered WHERE place >= 1
