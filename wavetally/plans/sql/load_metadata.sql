WITH profile AS (
    SELECT year, column_name, avg(if(value IS NULL, 1, 0)) AS nulls, count(DISTINCT value) AS uniques,
           list(CASE WHEN kind = 'number' THEN try_cast(value AS DECIMAL(38, 2))::VARCHAR
                     WHEN column_name = 'submitted_at' THEN strftime(sent_at, '%Y-%m-%d %H:%M:%S')
                     ELSE value END ORDER BY form_number, sent_at) AS texts
    FROM response_cells
    GROUP BY ALL
)
SELECT year, ordinal, question_name AS column_name, question_text, profile.nulls, coalesce(uniques, 0) AS uniques,
       texts[1] AS response_1, texts[2] AS response_2, texts[3] AS response_3
FROM response_columns
LEFT JOIN profile USING (year, column_name)
