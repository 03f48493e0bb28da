WITH stops AS (
    SELECT year, row_no, max(ordinal) AS last_answer
    FROM response_cells
    JOIN response_columns USING (year, column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT year, ordinal, question_name AS column_name, count(*) FILTER (last_answer >= ordinal) AS reached,
       count(*) FILTER (last_answer = ordinal) AS stopped
FROM response_columns
LEFT JOIN stops USING (year)
GROUP BY ALL
