SELECT year, respondent, country, company_size, titles, years_professional_experience, annual_salary_usd,
       education_level, employment_status, development_environments, development_languages_used,
       development_languages_wanted, databases_used, databases_wanted, student, has_analytics_title,
       has_analytics_title_only
FROM harmonised_responses
