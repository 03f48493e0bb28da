SELECT year, country, years_professional_experience, education_level,
       count(*) FILTER (has_analytics_title) AS with_count, count(*) - with_count AS without_count,
       quantile_disc(if(has_analytics_title, annual_salary_usd, NULL), 0.5) AS with_median,
       quantile_disc(if(has_analytics_title, NULL, annual_salary_usd), 0.5) AS without_median,
       with_median - without_median AS gap
FROM harmonised_responses
WHERE country IS NOT NULL AND experience IS NOT NULL AND education_level IS NOT NULL AND annual_salary_usd IS NOT NULL
GROUP BY year, country, years_professional_experience, education_level
HAVING gap IS NOT NULL
