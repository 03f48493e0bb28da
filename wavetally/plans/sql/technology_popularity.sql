WITH shares AS (
    SELECT year, list_name, choice, count(*) AS responses, count(*) / min(answered) AS share
    FROM (SELECT *, count(DISTINCT row_id) OVER (PARTITION BY year, list_name) AS answered FROM ticked_choices)
    WHERE list_name <> 'titles'
    GROUP BY ALL
)
SELECT shares.*, rank() OVER (PARTITION BY year, list_name ORDER BY responses DESC)::INTEGER AS place, previous_share
FROM shares
LEFT JOIN (SELECT year + 1 AS year, list_name, choice, share AS previous_share FROM shares)
    USING (year, list_name, choice)
