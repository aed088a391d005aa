WITH documents AS (
    SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, kind,
           CASE WHEN kind IN ('exhausted', 'progress') THEN try(decode(content)::JSON) END AS document
    FROM data_files
), entries AS (
    SELECT folder, unnest(json_extract(document, '$[*]')) AS entry FROM documents WHERE kind = 'exhausted'
), senders AS (
    SELECT folder, list_sort(list(DISTINCT entry ->> '$')) AS senders
    FROM entries WHERE json_type(entry) = 'VARCHAR' GROUP BY folder
), cursors AS (
    SELECT folder,
           max(CASE WHEN kind = 'progress' AND json_type(document, '$.last_processed_id') IN ('BIGINT', 'UBIGINT')
                    THEN (document ->> 'last_processed_id')::BIGINT END) AS saved
    FROM documents GROUP BY folder
)
SELECT folder, coalesce(senders, []) AS exhausted_senders, coalesce(saved, 0) AS last_processed_id
FROM cursors LEFT JOIN senders USING (folder)
