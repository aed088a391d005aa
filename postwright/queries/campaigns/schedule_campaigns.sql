WITH documents AS (
    SELECT path, modified_at, try(decode(content)::JSON) AS request FROM data_files WHERE kind = 'campaign'
), first AS (
    SELECT *, request ->> 'name' AS name,
           timezone('UTC', try_strptime(request ->> 'scheduled_time', '%Y-%m-%dT%H:%M:%S')) AS scheduled_time
    FROM documents
    WHERE json_type(request, '$.name') = 'VARCHAR' AND scheduled_time IS NOT NULL
      AND regexp_full_match(request ->> 'scheduled_time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at, path) = 1
)
SELECT row_number() OVER (ORDER BY modified_at, path) AS id, name,
       coalesce(request ->> 'template', 'default') AS template_used, scheduled_time,
       request::VARCHAR AS config_json, modified_at AS created_date, 'pending' AS status
FROM first
