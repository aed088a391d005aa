WITH documents AS (
    SELECT path, modified_at, try(decode(content)::JSON) AS request FROM data_files WHERE kind = 'campaign'
), first AS (
    SELECT *, request ->> 'name' AS name FROM documents WHERE json_type(request, '$.name') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at, path) = 1
)
SELECT *, false AS created FROM campaigns
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM campaigns) + row_number() OVER (ORDER BY modified_at, path), name,
       request ->> 'template', TIMESTAMPTZ '2024-01-30 23:59:59+00', NULL,
       coalesce((request ->> 'total_companies')::BIGINT, 0), 0, 0, 0, 'active', true
FROM first ANTI JOIN campaigns USING (name)
