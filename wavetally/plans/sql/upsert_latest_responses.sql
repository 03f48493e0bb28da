SELECT year, respondent, submitted_at, country, employment_status, annual_salary_usd, education_level,
       has_analytics_title
FROM harmonised_responses
QUALIFY row_number() OVER (PARTITION BY year, respondent ORDER BY submitted_at DESC) = 1
