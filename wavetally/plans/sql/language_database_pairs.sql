WITH pairs AS (
    SELECT year, languages.choice AS language_name, stores.choice AS database_name,
           count(DISTINCT row_id) OVER (PARTITION BY year) AS n,
           count(DISTINCT row_id) OVER (PARTITION BY year, languages.choice) AS language_users,
           count(DISTINCT row_id) OVER (PARTITION BY year, stores.choice) AS database_users
    FROM ticked_choices AS languages
    JOIN ticked_choices AS stores USING (row_id, year)
    WHERE languages.list_name = 'development_languages_used' AND stores.list_name = 'databases_used'
)
SELECT year, language_name, database_name, count(*) AS together, language_users, database_users,
       count(*) * n / (language_users * database_users) AS lift
FROM pairs
GROUP BY year, language_name, database_name, language_users, database_users, n
