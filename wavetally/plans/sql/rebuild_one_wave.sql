SELECT year, years_professional_experience, count_if(NOT rebuilt)::BIGINT AS rows_before,
       count_if(rebuilt)::BIGINT AS rows_after
FROM (
    SELECT year, years_professional_experience, false AS rebuilt FROM harmonised_responses
    UNION ALL
    SELECT year, if(year = 2019 AND experience = '8', '6-10 years', years_professional_experience), true
    FROM harmonised_responses
)
GROUP BY ALL
