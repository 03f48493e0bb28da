SELECT company_size,
    count_if(has_analytics_title) AS with_analytics_title,
    count_if(NOT has_analytics_title) AS without_analytics_title
FROM fct_all_responses
WHERE company_size IS NOT NULL
GROUP BY company_size
ORDER BY company_size
