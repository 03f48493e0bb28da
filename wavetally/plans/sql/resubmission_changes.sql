WITH answers AS (
    SELECT year, column_name, arg_min_null(value, sent_at) AS earlier, arg_max_null(value, sent_at) AS later
    FROM response_cells
    WHERE kind <> 'stamp'
    GROUP BY year, column_name, form_number
    HAVING count(DISTINCT sent_at) > 1
)
SELECT year, column_name, count(*) AS resubmitters,
       count(*) FILTER (earlier = later) AS kept,
       count(*) FILTER (earlier <> later) AS changed,
       count(later) FILTER (earlier IS NULL) AS added,
       count(earlier) FILTER (later IS NULL) AS withdrawn,
       avg((earlier = later)::INT) AS agreement
FROM answers
GROUP BY year, column_name
