SELECT year, 'education' AS question, education AS answer, education_level AS mapped_to, count(*) AS responses
FROM harmonised_responses
WHERE education_is_unmapped
GROUP BY ALL
UNION ALL
SELECT year, 'experience', experience, years_professional_experience, count(*)
FROM harmonised_responses
WHERE years_professional_experience = '10+ years'
  AND coalesce(try_cast(regexp_extract(experience, '[0-9]+') AS DOUBLE), 0) < 10
GROUP BY ALL
