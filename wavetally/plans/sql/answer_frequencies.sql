SELECT year, column_name, row_number() OVER (question ORDER BY responses DESC, answer)::INTEGER AS place,
       answer, responses, responses / sum(responses) OVER question AS share
FROM (
    SELECT year, column_name, value AS answer, count(*) AS responses
    FROM response_cells
    WHERE kind = 'text' AND value IS NOT NULL
    GROUP BY ALL
)
WINDOW question AS (PARTITION BY year, column_name)
QUALIFY place <= 25
