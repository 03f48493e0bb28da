-- Every cell of the raw tables as text, nulls included. Negative zero is written as zero.
WITH cells AS (
    FROM (SELECT 2017 AS year, row_number() OVER () AS row_no, country AS home, respondent AS form_number,
                 submitted_at AS sent_at, COLUMNS(*)::VARCHAR FROM survey_2017_responses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year, row_no, home, form_number, sent_at))))
    UNION ALL
    FROM (SELECT 2018 AS year, row_number() OVER () AS row_no, country AS home, respondent AS form_number,
                 submitted_at AS sent_at, COLUMNS(*)::VARCHAR FROM survey_2018_responses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year, row_no, home, form_number, sent_at))))
    UNION ALL
    FROM (SELECT 2019 AS year, row_number() OVER () AS row_no, country AS home, respondent AS form_number,
                 submitted_at AS sent_at, COLUMNS(*)::VARCHAR FROM survey_2019_responses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year, row_no, home, form_number, sent_at))))
), typed AS (
    SELECT *,
           CASE WHEN column_name IN ('respondent', 'submitted_at') THEN 'stamp'
                WHEN column_name IN ('salary', 'converted_salary', 'converted_comp', 'work_week_hrs')
                     OR (column_name = 'age' AND year = 2019) THEN 'number'
                ELSE 'text' END AS kind
    FROM cells
)
SELECT * REPLACE (if(kind = 'number' AND value = '-0.0', '0.0', value) AS value) FROM typed
