WITH salaried AS (
    SELECT year, respondent, country, annual_salary_usd, quantile_disc(annual_salary_usd, 0.5) OVER peers AS peer_median
    FROM harmonised_responses
    WHERE country IS NOT NULL AND annual_salary_usd > 0
    WINDOW peers AS (PARTITION BY year, country, years_professional_experience)
    QUALIFY count(*) OVER peers >= 20
), mistakes (mistake, factor) AS (
    VALUES ('given_in_thousands', 1000::DOUBLE), ('monthly_taken_as_yearly', 12),
           ('yearly_taken_as_monthly', 1 / 12), ('yearly_taken_as_weekly', 1 / 50)
)
SELECT salaried.*, mistake, annual_salary_usd * factor AS meant_salary
FROM salaried
JOIN mistakes ON annual_salary_usd * factor BETWEEN peer_median / 2 AND peer_median * 2
