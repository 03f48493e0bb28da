-- Each year's combinations of country, experience and education, with the raked weight of one of their rows.
WITH RECURSIVE cells AS (
    SELECT year, [coalesce(answer, 'Unset') FOR answer IN [country, years_professional_experience, education_level]]
               AS answers,
           count(*) AS responses, count_if(has_analytics_title)::BIGINT AS analytics_titles
    FROM harmonised_responses
    GROUP BY ALL
), margins AS (
    SELECT year, attribute, value, sum(responses) AS own,
           sum(sum(responses)) OVER (PARTITION BY attribute, value) AS pooled
    FROM (SELECT year, responses, unnest([1, 2, 3]) AS attribute, unnest(answers) AS value FROM cells)
    GROUP BY year, attribute, value
), targets AS (
    SELECT year, attribute, value, pooled * sum(own) OVER question / sum(pooled) OVER question AS target
    FROM margins
    WINDOW question AS (PARTITION BY year, attribute)
), fit AS (
    SELECT 0 AS step, *, 1::DOUBLE AS weight FROM cells
    UNION ALL
    SELECT step + 1, fit.year, answers, responses, analytics_titles,
           weight * target / sum(weight * responses) OVER (PARTITION BY fit.year, value)
    FROM fit
    JOIN targets ON targets.year = fit.year AND attribute = step % 3 + 1 AND value = answers[step % 3 + 1]
    WHERE step < 60
)
SELECT year, answers[1] AS country, answers[2] AS years_professional_experience, answers[3] AS education_level,
       responses, analytics_titles, weight
FROM fit
WHERE step = 60
