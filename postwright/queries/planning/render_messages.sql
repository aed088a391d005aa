WITH contacts AS (
    SELECT id, company_name, hr_email, coalesce(nullif(position, ''), 'Software Engineer') AS job FROM companies
)
SELECT id AS company_id,
       list_reduce([replace(piece, '{company_name}', company_name) FOR piece IN string_split(subject, '{position}')],
                   lambda a, b: a || job || b) AS subject,
       body.replace('{company_name}', company_name).replace('{hr_email}', coalesce(hr_email, ''))
           .replace('{hr_name}', 'HR Manager').replace('{position}', job) AS body,
       coalesce(is_html, true) AS is_html
FROM contacts JOIN mail_templates ON name = 'job_inquiry'
