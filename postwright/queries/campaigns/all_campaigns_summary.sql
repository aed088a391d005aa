SELECT 'All Campaigns' AS name, min(start_date) AS start_date, max(end_date) AS end_date,
       sum(total_companies)::BIGINT AS total_companies, sum(total_sent)::BIGINT AS total_sent,
       sum(total_failed)::BIGINT AS total_failed, avg(success_rate) AS success_rate
FROM campaigns
