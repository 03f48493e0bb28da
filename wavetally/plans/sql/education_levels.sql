SELECT year, education AS answer, education_level, count(*) AS responses FROM harmonised_responses GROUP BY ALL
