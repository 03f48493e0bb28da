SELECT year, grouping(country, years_professional_experience, education_level)::INTEGER AS rolled_up,
       country, years_professional_experience, education_level, count(*) AS responses,
       count_if(has_analytics_title)::BIGINT AS analytics_titles, count(annual_salary_usd) AS salaries,
       quantile_disc(annual_salary_usd, 0.5) AS median_salary
FROM harmonised_responses
GROUP BY year, CUBE (country, years_professional_experience, education_level)
