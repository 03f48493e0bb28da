SELECT year, combination, title_count, count(*) AS responses, count_if(has_analytics_title)::BIGINT AS analytics_titles,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (
    SELECT row_id, string_agg(choice, ';' ORDER BY choice) AS combination, count(*)::INTEGER AS title_count
    FROM ticked_choices
    WHERE list_name = 'titles'
    GROUP BY row_id
)
JOIN harmonised_responses USING (row_id)
GROUP BY year, combination, title_count
