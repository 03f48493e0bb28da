SELECT year, count(*) AS total_respondents, count_if(has_analytics_title)::BIGINT AS analytics_titles,
       count_if(has_analytics_title_only)::BIGINT AS analytics_titles_only,
       ((analytics_titles * 100000 // total_respondents + 5) // 10) / 100 AS percent_analytics_titles
FROM harmonised_responses
GROUP BY year
