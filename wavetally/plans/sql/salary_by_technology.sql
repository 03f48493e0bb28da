SELECT year, country, list_name, choice, count(*) AS salaries, quantile_disc(annual_salary_usd, 0.5) AS median_salary,
       country_median
FROM (
    SELECT *, quantile_disc(annual_salary_usd, 0.5) OVER (PARTITION BY year, country) AS country_median
    FROM common_responses
    WHERE country IS NOT NULL AND annual_salary_usd IS NOT NULL
)
JOIN ticked_choices USING (row_id, year)
WHERE list_name IN ('development_languages_used', 'databases_used')
GROUP BY ALL
