WITH answers AS (
    FROM (SELECT row_id, year, company_size, country, education_level, employment_status, years_professional_experience,
                 has_analytics_title::VARCHAR AS has_analytics_title, student::VARCHAR AS student
          FROM harmonised_responses)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (row_id, year))))
), cells AS (
    SELECT year, a.attribute AS first_attribute, b.attribute AS second_attribute, a.value AS x, b.value AS y,
           count(a.value || b.value) AS observed
    FROM answers AS a
    JOIN answers AS b USING (row_id, year)
    WHERE a.attribute < b.attribute
    GROUP BY ALL
), sizes AS (
    SELECT year, first_attribute, second_attribute, sum(observed)::BIGINT AS responses FROM cells GROUP BY ALL
), grid AS (
    SELECT year, first_attribute, second_attribute, x, y, x_total * y_total / responses AS expected
    FROM (SELECT * EXCLUDE (y, observed), sum(observed) AS x_total FROM cells WHERE observed > 0 GROUP BY ALL)
    JOIN (SELECT * EXCLUDE (x, observed), sum(observed) AS y_total FROM cells WHERE observed > 0 GROUP BY ALL)
        USING (year, first_attribute, second_attribute)
    JOIN sizes USING (year, first_attribute, second_attribute)
), tests AS (
    SELECT year, first_attribute, second_attribute, least(count(DISTINCT x), count(DISTINCT y)) AS levels,
           sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi_square
    FROM grid
    LEFT JOIN cells USING (year, first_attribute, second_attribute, x, y)
    GROUP BY ALL
    HAVING levels > 1
)
SELECT sizes.*, chi_square, sqrt(chi_square / (responses * (levels - 1))) AS strength
FROM sizes
LEFT JOIN tests USING (year, first_attribute, second_attribute)
