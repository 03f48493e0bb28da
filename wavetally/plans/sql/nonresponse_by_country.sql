SELECT *, missing / responses AS nulls, sum(missing) OVER wave / sum(responses) OVER wave AS wave_nulls
FROM (
    SELECT year, home AS country, column_name, count(*) AS responses, count(*) - count(value) AS missing
    FROM response_cells
    WHERE kind <> 'stamp' AND column_name <> 'country'
    GROUP BY ALL
)
WINDOW wave AS (PARTITION BY year, column_name)
