WITH bars AS (
    SELECT country, year, histogram(years_professional_experience) AS mix,
           1.5::DOUBLE * max(count(*)) OVER (PARTITION BY country) AS y_max
    FROM harmonised_responses
    WHERE country IS NOT NULL AND experience IS NOT NULL
    GROUP BY country, year
), points AS (
    SELECT *, coalesce(mix[series], 0)::BIGINT AS value
    FROM (SELECT *, unnest(['0-2 years', '3-5 years', '6-10 years', '10+ years']) AS series,
                 unnest([0, 1, 2, 3]) AS position FROM bars)
)
SELECT country, year, series, position, value, lag(value, 1, 0) OVER bar AS previous_value,
       (sum(value) OVER bar - value)::BIGINT AS base, y_max
FROM points
WINDOW bar AS (PARTITION BY country, year ORDER BY position)
