WITH quartiles AS (
    SELECT year, country, list_sort(list(annual_salary_usd)) AS sorted,
           sorted[ceil(count(*) / 4)::BIGINT] AS q1, sorted[ceil(3 * count(*) / 4)::BIGINT] AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM common_responses
    WHERE annual_salary_usd IS NOT NULL
    GROUP BY year, country
    HAVING count(*) >= 20
)
SELECT year, respondent, country, annual_salary_usd, if(annual_salary_usd < low_fence, 'low', 'high') AS side,
       low_fence, high_fence
FROM common_responses
JOIN quartiles USING (year, country)
WHERE annual_salary_usd NOT BETWEEN low_fence AND high_fence
