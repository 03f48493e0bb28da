WITH options AS (
    SELECT *, count(*) OVER (PARTITION BY year, column_name) AS size
    FROM (
        SELECT DISTINCT year, column_name, trim(unnest(string_split(value, ';')), ' ') AS piece
        FROM response_cells
        WHERE kind = 'text'
    )
    WHERE piece <> ''
)
SELECT later.year, later.column_name, earlier.column_name AS previous_column, count(*) AS shared,
       count(*) / (min(later.size) + min(earlier.size) - count(*)) AS overlap
FROM options AS later
JOIN options AS earlier ON later.year = earlier.year + 1 AND later.piece = earlier.piece
GROUP BY ALL
