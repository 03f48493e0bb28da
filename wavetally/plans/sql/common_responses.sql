-- Every response under the names that the waves have in common, with its answers still raw.
SELECT row_number() OVER (ORDER BY year, respondent, submitted_at) AS row_id, *
FROM (
    SELECT 2017, respondent, submitted_at, country, company_size, replace(developer_type, ' ', ''), years_coded_job,
           salary, formal_education, employment_status, i_d_e, have_worked_language, want_work_language,
           have_worked_database, want_work_database, professional
    FROM survey_2017_responses
    UNION ALL
    SELECT 2018, respondent, submitted_at, country, company_size, dev_type, years_coding_prof,
           converted_salary, formal_education, employment, i_d_e, language_worked_with, language_desire_next_year,
           database_worked_with, database_desire_next_year, student
    FROM survey_2018_responses
    UNION ALL
    SELECT 2019, respondent, submitted_at, country, org_size, dev_type, years_code_pro,
           converted_comp, ed_level, employment, dev_environ, language_worked_with, language_desire_next_year,
           database_worked_with, database_desire_next_year, student
    FROM survey_2019_responses
) AS waves (
    year, respondent, submitted_at, country, company_size, titles, experience,
    annual_salary_usd, education, employment_status, development_environments, development_languages_used,
    development_languages_wanted, databases_used, databases_wanted, study_status
)
