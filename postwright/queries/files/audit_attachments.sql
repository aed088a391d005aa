WITH paths AS (
    SELECT unnest(attachments) AS path FROM mail_templates
    UNION SELECT path FROM data_files WHERE kind = 'attachment'
), sized AS (
    SELECT path, size_bytes AS listed, coalesce(size_bytes, 0) AS size
    FROM paths LEFT JOIN (SELECT * FROM data_files WHERE kind = 'attachment') USING (path)
    WHERE path IS NOT NULL
)
SELECT path,
       CASE WHEN listed IS NULL THEN 'missing' WHEN size > 5242880 THEN 'too_large'
            WHEN NOT regexp_matches(lower(path), '[^/]\.(pdf|doc|docx|txt|jpg|png)$') THEN 'bad_type'
            ELSE 'ok' END AS verdict,
       size AS size_bytes,
       CASE WHEN size = 0 THEN '0 B' WHEN size < 1024 THEN printf('%.1f B', size / 1)
            WHEN size < 1024 ** 2 THEN printf('%.1f KB', size / 1024)
            WHEN size < 1024 ** 3 THEN printf('%.1f MB', size / 1024 ** 2)
            ELSE printf('%.1f GB', size / 1024 ** 3) END AS size_label
FROM sized
