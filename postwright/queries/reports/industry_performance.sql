WITH sends AS (
    SELECT company_id, l.status, coalesce(template_used, '') AS used,
           coalesce(list_filter(['technology', 'finance', 'healthcare', 'education', 'retail', 'manufacturing',
                                 'consulting', 'media', 'automotive', 'energy'],
                                lambda word: contains(lower(industry), word))[1], 'general') AS sector
    FROM sent_emails AS l JOIN companies ON companies.id = company_id
)
SELECT CASE WHEN sector IS NULL THEN 'all' WHEN used IS NULL THEN 'industry' ELSE 'template' END AS scope,
       coalesce(sector, '') AS industry_group, coalesce(used, '') AS template, count(*) AS total_sent,
       count(*) FILTER (status = 'sent') AS successful, count(*) FILTER (status = 'failed') AS failed,
       count(DISTINCT company_id) FILTER (status = 'sent') AS companies_reached,
       successful / total_sent * 100 AS success_rate
FROM sends GROUP BY ROLLUP (sector, used) HAVING count(*) > 0
