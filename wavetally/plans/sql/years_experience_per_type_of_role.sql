SELECT year, years_professional_experience,
       count_if(has_analytics_title)::BIGINT AS with_analytics_title,
       count(*) - with_analytics_title AS without_analytics_title
FROM harmonised_responses
WHERE experience IS NOT NULL
GROUP BY year, years_professional_experience
ORDER BY year DESC, years_professional_experience
