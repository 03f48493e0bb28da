SELECT year, employment_status, count(*) AS respondents
FROM (SELECT DISTINCT ON (year, respondent) * FROM common_responses ORDER BY submitted_at DESC)
GROUP BY ALL
