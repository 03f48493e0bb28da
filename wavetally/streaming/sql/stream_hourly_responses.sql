SELECT year, date_trunc('hour', submitted_at) AS hour_start, count(*) AS responses,
       count_if(has_analytics_title)::BIGINT AS analytics_titles, count_if(student)::BIGINT AS students
FROM harmonised_responses
GROUP BY ALL
