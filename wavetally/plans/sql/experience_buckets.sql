SELECT year, experience AS answer, years_professional_experience, count(*) AS responses
FROM harmonised_responses
GROUP BY ALL
