WITH cleaned AS (
    SELECT * REPLACE (lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS hr_email)
    FROM raw_contacts WHERE company_name IS NOT NULL AND hr_email IS NOT NULL
)
SELECT company_name, hr_email, src_file, src_row, coalesce(location, '') AS location,
       coalesce(position, '') AS position, count(*) OVER (PARTITION BY company_name, hr_email) AS times_seen
FROM cleaned QUALIFY row_number() OVER (PARTITION BY company_name, hr_email ORDER BY src_file, src_row) = 1
