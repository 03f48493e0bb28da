WITH counts AS (
    SELECT year, country, count(*) AS n, count_if(has_analytics_title)::BIGINT AS hits
    FROM harmonised_responses
    WHERE country IS NOT NULL
    GROUP BY ALL
), parts AS (
    SELECT *, 1.96::DOUBLE AS z, (hits + z * z / 2) / (n + z * z) AS centre,
           z * sqrt(hits * (n - hits) / n + z * z / 4) / (n + z * z) AS margin
    FROM counts
)
SELECT year, country, n AS responses, hits AS analytics_titles, hits / n AS share,
       if(hits = 0, 0, centre - margin) AS low, if(hits = n, 1, centre + margin) AS high
FROM parts
