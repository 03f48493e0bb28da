WITH ticks AS (
    SELECT year, list_name, choice, has_analytics_title AS analytics,
           count(DISTINCT row_id) FILTER (has_analytics_title) OVER question AS with_rows,
           count(DISTINCT row_id) FILTER (NOT has_analytics_title) OVER question AS without_rows
    FROM ticked_choices
    JOIN harmonised_responses USING (row_id, year)
    WHERE list_name IN ('development_environments', 'development_languages_used', 'databases_used')
    WINDOW question AS (PARTITION BY year, list_name)
)
SELECT year, list_name, choice,
       count(*) FILTER (analytics) / nullif(min(with_rows), 0) AS share_with_analytics,
       count(*) FILTER (NOT analytics) / nullif(min(without_rows), 0) AS share_without_analytics,
       share_with_analytics / nullif(share_without_analytics, 0) AS ratio
FROM ticks
GROUP BY year, list_name, choice
