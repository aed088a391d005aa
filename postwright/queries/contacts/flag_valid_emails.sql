WITH addresses AS (
    SELECT src_file, src_row, hr_email,
           lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS cleaned
    FROM raw_contacts
)
SELECT src_file, src_row, hr_email,
       coalesce(regexp_matches(hr_email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS is_valid,
       coalesce(regexp_matches(cleaned, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)
           AS valid_after_cleaning
FROM addresses
