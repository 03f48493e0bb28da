SELECT sent_at::DATE AS submitted_on, column_name, count(*) AS responses, count(*) - count(value) AS missing,
       avg(if(value IS NULL, 1, 0)) AS nulls
FROM response_cells
WHERE year = 2019 AND kind <> 'stamp'
GROUP BY ALL
