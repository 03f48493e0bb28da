SELECT year, country, has_analytics_title, n AS salaries,
       sorted[ceil(10 * n / 100)::BIGINT] AS p10, sorted[ceil(25 * n / 100)::BIGINT] AS p25,
       sorted[ceil(50 * n / 100)::BIGINT] AS p50, sorted[ceil(75 * n / 100)::BIGINT] AS p75,
       sorted[ceil(90 * n / 100)::BIGINT] AS p90
FROM (
    SELECT year, country, has_analytics_title, count(*) AS n, list_sort(list(annual_salary_usd)) AS sorted
    FROM harmonised_responses
    WHERE country IS NOT NULL AND annual_salary_usd IS NOT NULL
    GROUP BY ALL
)
