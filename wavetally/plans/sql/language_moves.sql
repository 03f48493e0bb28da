-- How many responses drop one language and want to pick up another.
WITH one_sided AS (
    SELECT row_id, year, choice, min(list_name) LIKE '%used' AS dropped
    FROM ticked_choices
    WHERE list_name LIKE 'development_languages%'
    GROUP BY row_id, year, choice
    HAVING count(*) = 1
)
SELECT year, origin.choice AS from_language, goal.choice AS to_language, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY year, origin.choice) AS share
FROM one_sided AS origin
JOIN one_sided AS goal USING (row_id, year)
WHERE origin.dropped AND NOT goal.dropped
GROUP BY year, origin.choice, goal.choice
