WITH cleaned AS (
    SELECT * REPLACE (lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS hr_email)
    FROM raw_contacts WHERE company_name IS NOT NULL AND hr_email IS NOT NULL
), stored AS (
    SELECT company_name, lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS hr_email
    FROM companies
), fresh AS (
    SELECT * FROM cleaned ANTI JOIN stored USING (company_name, hr_email)
    QUALIFY row_number() OVER (PARTITION BY company_name, hr_email ORDER BY src_file, src_row) = 1
)
SELECT id, company_name, hr_email, industry, position, status, sent_timestamp, false AS added FROM companies
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM companies) + row_number() OVER (ORDER BY src_file, src_row),
       company_name, hr_email, coalesce(industry, ''), coalesce(position, ''), 'pending', NULL, true
FROM fresh
