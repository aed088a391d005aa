WITH counts AS (
    SELECT CASE WHEN grouping(src_file) = 1 THEN 'all' ELSE 'file' END AS scope,
           coalesce(src_file, '') AS src_file, count(*) AS total_rows,
           count(*) FILTER (company_name IS NULL) AS empty_names, count(*) FILTER (hr_email IS NULL) AS empty_emails,
           count(*) FILTER (NOT regexp_matches(hr_email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
               AS invalid_emails,
           count(hr_email) - count(DISTINCT hr_email) AS duplicate_emails,
           count(DISTINCT hr_email) AS unique_emails,
           count(*) FILTER (company_name IS NOT NULL AND hr_email IS NOT NULL) AS valid_companies
    FROM raw_contacts GROUP BY ROLLUP (raw_contacts.src_file)
)
SELECT *, CASE WHEN total_rows = 0 THEN 0 ELSE valid_companies / total_rows * 100 END AS completion_rate,
       (empty_names > 0)::INT + (empty_emails > 0)::INT + (invalid_emails > 0)::INT
           + (duplicate_emails > 0)::INT AS warning_count
FROM counts
