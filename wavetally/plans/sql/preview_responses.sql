SELECT row_number() OVER (ORDER BY year DESC, respondent, submitted_at) - 1 AS row_index,
       year, respondent, country, titles, years_professional_experience, education_level, annual_salary_usd
FROM harmonised_responses
QUALIFY row_index < 100
