SELECT year, check_name, total_rows, failing, failing = 0 AS passed
FROM (
    SELECT year, count(*) AS total_rows,
           count(*) - count(DISTINCT (respondent, submitted_at)) AS exact_copy,
           count(DISTINCT (respondent, submitted_at)) - count(DISTINCT respondent) AS resubmission,
           count(*) FILTER (coalesce(country, '') = '') AS no_country,
           count(*) FILTER (annual_salary_usd <= 0) AS salary_not_positive,
           count(*) FILTER (list_contains(titles || development_environments || development_languages_used
               || development_languages_wanted || databases_used || databases_wanted, '')) AS empty_list_piece
    FROM harmonised_responses
    GROUP BY year
)
UNPIVOT (failing FOR check_name IN (exact_copy, resubmission, no_country, salary_not_positive, empty_list_piece))
