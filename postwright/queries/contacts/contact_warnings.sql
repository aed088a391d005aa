WITH counts AS (
    SELECT CASE WHEN grouping(src_file) = 1 THEN 'all' ELSE 'file' END AS scope,
           coalesce(src_file, '') AS src_file,
           count(*) FILTER (company_name IS NULL) AS empty_names, count(*) FILTER (hr_email IS NULL) AS empty_emails,
           count(*) FILTER (NOT regexp_matches(hr_email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
               AS invalid_emails,
           count(hr_email) - count(DISTINCT hr_email) AS duplicate_emails
    FROM raw_contacts GROUP BY ROLLUP (raw_contacts.src_file)
)
SELECT scope, src_file, problem, affected_rows,
       CASE problem WHEN 'empty_names' THEN 'Rows without a company name: '
                    WHEN 'empty_emails' THEN 'Rows without an address: '
                    WHEN 'invalid_emails' THEN 'Malformed addresses: '
                    ELSE 'Repeated addresses: ' END || affected_rows AS warning
FROM counts UNPIVOT (affected_rows FOR problem IN (empty_names, empty_emails, invalid_emails, duplicate_emails))
WHERE affected_rows > 0
