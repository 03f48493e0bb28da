WITH countries AS (
    SELECT year, country, count(*) / sum(count(*)) OVER (PARTITION BY year) AS part,
           avg(has_analytics_title::INT) AS rate
    FROM harmonised_responses
    GROUP BY year, country
), years AS (
    SELECT year, avg(has_analytics_title::INT) AS rate FROM harmonised_responses GROUP BY year
), paired AS (
    SELECT coalesce(later.year, earlier.year + 1) AS year, coalesce(later.country, earlier.country) AS country,
           earlier.rate AS previous_share, later.rate AS share,
           coalesce(earlier.part, 0) AS old_part, coalesce(later.part, 0) AS new_part,
           coalesce(earlier.rate, later.rate) AS old_rate, coalesce(later.rate, earlier.rate) AS new_rate
    FROM countries AS later
    FULL JOIN countries AS earlier ON earlier.year + 1 = later.year AND earlier.country IS NOT DISTINCT FROM later.country
)
SELECT paired.year, country, previous_share, share,
       (new_part - old_part) * (old_rate + new_rate - last_year.rate - this_year.rate) / 2 AS mix_effect,
       (new_rate - old_rate) * (old_part + new_part) / 2 AS rate_effect
FROM paired
JOIN years AS this_year ON this_year.year = paired.year
JOIN years AS last_year ON last_year.year = paired.year - 1
