WITH cleaned AS (
    SELECT * REPLACE (lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS hr_email,
                      regexp_replace(founded_year, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS founded_year)
    FROM raw_contacts WHERE company_name IS NOT NULL AND hr_email IS NOT NULL
), firsts AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY company_name, hr_email ORDER BY src_file, src_row) = 1
)
SELECT row_number() OVER (ORDER BY src_file, src_row) AS id, company_name, hr_email,
       coalesce(website, '') AS website, coalesce(location, '') AS location,
       coalesce(industry, '') AS industry, coalesce(company_size, '') AS company_size,
       CASE WHEN regexp_full_match(founded_year, '[0-9]{4}(\.0)?') THEN left(founded_year, 4)::INT END AS founded_year,
       0 AS email_sent, NULL::TIMESTAMPTZ AS sent_timestamp, 'pending' AS status,
       NULL::VARCHAR AS error_message, coalesce(position, '') AS position
FROM firsts
