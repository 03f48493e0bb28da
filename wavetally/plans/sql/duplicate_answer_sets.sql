SELECT year, min(form_number) AS first_respondent, max(form_number) AS last_respondent,
       count(DISTINCT form_number) AS respondents, count(*) AS responses
FROM (
    SELECT year, row_no, form_number, list(value ORDER BY column_name) AS answers
    FROM response_cells
    WHERE kind <> 'stamp'
    GROUP BY ALL
    HAVING count(value) >= 10
)
GROUP BY year, answers
HAVING respondents > 1
