SELECT year,
       avg(if(has_analytics_title, advanced, NULL)) AS percent_analytics_with_advanced_degrees,
       avg(if(has_analytics_title, NULL, advanced)) AS percent_without_analytics_with_advanced_degrees
FROM (SELECT *, if(education_level IN ('Masters', 'Advanced'), 1, 0) AS advanced FROM harmonised_responses)
GROUP BY year
