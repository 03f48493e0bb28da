WITH shares AS (
    SELECT year, attribute, value, count(*) / sum(count(*)) OVER (PARTITION BY year, attribute) AS share
    FROM harmonised_responses
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (country, company_size, years_professional_experience, education_level, employment_status)
    )
    GROUP BY year, attribute, value
), paired AS (
    SELECT coalesce(later.year, earlier.year + 1) AS year, coalesce(later.attribute, earlier.attribute) AS attribute,
           later.share AS later_share, earlier.share AS earlier_share
    FROM shares AS later
    FULL JOIN shares AS earlier ON later.year = earlier.year + 1 AND later.attribute = earlier.attribute
        AND later.value IS NOT DISTINCT FROM earlier.value
)
SELECT year, attribute, sum(abs(coalesce(later_share, 0) - coalesce(earlier_share, 0))) / 2 AS distance,
       count(*) - count(earlier_share) AS new_values, count(*) - count(later_share) AS lost_values
FROM paired
WHERE year IN (SELECT year FROM shares) AND year - 1 IN (SELECT year FROM shares)
GROUP BY ALL
