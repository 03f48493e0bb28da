SELECT year,
       quantile_disc(if(has_analytics_title, annual_salary_usd, NULL), 0.5) AS with_analytics_roles,
       quantile_disc(if(has_analytics_title, NULL, annual_salary_usd), 0.5) AS without_analytics_roles
FROM harmonised_responses
WHERE country = 'United States'
GROUP BY year
