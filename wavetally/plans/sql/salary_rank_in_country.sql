SELECT year, respondent, country, annual_salary_usd,
       rank() OVER (PARTITION BY year, country ORDER BY annual_salary_usd DESC) AS place,
       cume_dist() OVER (PARTITION BY year, country ORDER BY annual_salary_usd) AS share_at_or_below
FROM common_responses
WHERE country IS NOT NULL AND annual_salary_usd IS NOT NULL
