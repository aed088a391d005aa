WITH grouped AS (
    SELECT *, coalesce(list_filter(['technology', 'finance', 'healthcare', 'education', 'retail', 'manufacturing',
                                 'consulting', 'media', 'automotive', 'energy'],
                                lambda word: contains(lower(industry), word))[1], 'general') AS industry_group
    FROM companies
)
SELECT id AS company_id, industry_group,
       body.replace('{company_name}', company_name)
           .replace('{hr_name}', 'HR Team')
           .replace('{hr_email}', coalesce(hr_email, ''))
           .replace('{industry}', coalesce(industry, 'your industry'))
           .replace('{location}', coalesce(location, 'your location'))
           .replace('{company_size}', coalesce(company_size, 'your organization'))
           .replace('{sender_name}', 'Job Seeker')
           .replace('{sender_role}', 'Software Developer')
           .replace('{sender_experience}', '3+ years')
           .replace('{sender_skills}', 'Python, JavaScript, SQL')
           .replace('{sender_location}', 'Available to relocate')
           .replace('{industry_note}', 'I follow ' || industry_group || ' news')
           .replace('{role_interest}', industry_group || ' engineering') AS body,
       [industry_group, industry_group || ' engineering'] AS keywords
FROM grouped JOIN mail_templates ON name = 'industry_pitch'
