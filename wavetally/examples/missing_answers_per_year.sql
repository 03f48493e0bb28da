SELECT year, avg(nulls) AS mean_nulls, max(nulls) AS most_nulls
FROM metadata
GROUP BY year
ORDER BY year
