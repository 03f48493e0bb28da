-- One row per response, multi-select list and distinct clean choice.
SELECT DISTINCT row_id, year, list_name, choice
FROM (
    SELECT row_id, year, list_name, trim(unnest(pieces), ' ') AS choice
    FROM (SELECT row_id, year, COLUMNS('^(titles|development_|databases_)') FROM harmonised_responses)
    UNPIVOT (pieces FOR list_name IN (COLUMNS(* EXCLUDE (row_id, year))))
)
WHERE choice NOT IN ('', 'Unset')
