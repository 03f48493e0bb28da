WITH counts AS (
    SELECT year, count(*) AS total_respondents,
           count_if(has_analytics_title)::BIGINT AS analytics_titles,
           count_if(has_analytics_title AND NOT has_analytics_title_only)::BIGINT AS analytics_and_other_titles,
           count_if(has_analytics_title_only)::BIGINT AS analytics_titles_only
    FROM harmonised_responses
    GROUP BY year
)
SELECT *, ((COLUMNS('^(analytics.*)') * 100000 // total_respondents + 5) // 10) / 100 AS "percent_\1" FROM counts
