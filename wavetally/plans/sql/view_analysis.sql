SELECT 0::BIGINT AS line_no, '|year|years_professional_experience|with_analytics_title|without_analytics_title' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY year DESC, years_professional_experience) AS line_no,
       concat_ws('|', line_no - 1, year, years_professional_experience, count_if(has_analytics_title),
                 count_if(NOT has_analytics_title))
FROM harmonised_responses
WHERE experience IS NOT NULL
GROUP BY year, years_professional_experience
