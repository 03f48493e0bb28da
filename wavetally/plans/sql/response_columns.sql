-- The columns of each raw table in order, with the question at the same position.
WITH layouts AS (
    SELECT 2017 AS year, list(column_name) AS names FROM (DESCRIBE survey_2017_responses)
    UNION ALL SELECT 2018, list(column_name) FROM (DESCRIBE survey_2018_responses)
    UNION ALL SELECT 2019, list(column_name) FROM (DESCRIBE survey_2019_responses)
), questions AS (
    SELECT 2017 AS year, ordinal, column_name AS question_name, question_text FROM survey_2017_questions
    UNION ALL SELECT 2018, ordinal, column_name, question_text FROM survey_2018_questions
    UNION ALL SELECT 2019, ordinal, column_name, question_text FROM survey_2019_questions
)
SELECT year, ordinal::INTEGER AS ordinal, column_name, question_name, question_text
FROM (SELECT year, generate_subscripts(names, 1) - 1 AS ordinal, unnest(names) AS column_name FROM layouts)
LEFT JOIN questions USING (year, ordinal)
