SELECT year,
       avg(if(has_analytics_title, 1, 0)) AS students_with_analytics_titles,
       avg(if(has_analytics_title, 0, 1)) AS students_without_analytics_titles
FROM harmonised_responses
WHERE student AND year IN (2018, 2019)
GROUP BY year
ORDER BY year
