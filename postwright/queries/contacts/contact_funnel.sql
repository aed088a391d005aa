WITH cleaned AS (
    SELECT src_file, src_row, company_name,
           lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
    FROM raw_contacts
), stored AS (
    SELECT company_name, lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           max(CASE WHEN sent_timestamp IS NULL THEN 4 WHEN status = 'sent' THEN 6 ELSE 5 END) AS reached
    FROM companies GROUP BY ALL
), staged AS (
    SELECT src_file,
           CASE WHEN company_name IS NULL OR address IS NULL THEN 0
                WHEN row_number() OVER (PARTITION BY company_name, address ORDER BY src_file, src_row) > 1 THEN 1
                WHEN NOT regexp_matches(address, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 2
                ELSE coalesce(reached, 3) END AS stage
    FROM cleaned LEFT JOIN stored USING (company_name, address)
)
SELECT src_file, count(*) AS raw_rows, count(*) FILTER (stage >= 1) AS complete_rows,
       count(*) FILTER (stage >= 2) AS first_rows, count(*) FILTER (stage >= 3) AS valid_rows,
       count(*) FILTER (stage >= 4) AS stored_rows, count(*) FILTER (stage >= 5) AS attempted_rows,
       count(*) FILTER (stage >= 6) AS sent_rows
FROM staged GROUP BY src_file
