-- Every response with its lists split and its answers recoded by lookup tables.
WITH buckets (year, bucket, answers) AS (
    -- The experience answers on each year's form that mean less than the top bucket.
    VALUES (2017, '0-2 years', ['Less than a year', '1 to 2 years']),
           (2017, '3-5 years', ['2 to 3 years', '3 to 4 years', '4 to 5 years']),
           (2017, '6-10 years', ['5 to 6 years', '6 to 7 years', '7 to 8 years', '8 to 9 years', '9 to 10 years']),
           (2018, '0-2 years', ['0-2 years']),
           (2018, '3-5 years', ['3-5 years']),
           (2018, '6-10 years', ['6-8 years', '9-11 years']),
           (2019, '0-2 years', ['Less than 1 year', '1', '2']),
           (2019, '3-5 years', ['3', '4', '5']),
           (2019, '6-10 years', ['6', '7', ' 8', '9', '10'])
), levels (priority, since, fragment, level) AS (
    -- The fragments that mark each education level.
    VALUES (1, 2017, 'never completed', 'None'),
           (2, 2017, 'Primary', 'Primary'),
           (3, 2017, 'Secondary', 'High School'),
           (4, 2017, 'Bachelor', 'College'),
           (5, 2017, 'Some college', 'Some college'),
           (5, 2018, 'Associate', 'Some college'),
           (6, 2017, 'Master', 'Masters'),
           (7, 2017, 'Doctoral', 'Advanced'),
           (7, 2017, 'Professional', 'Advanced'),
           (7, 2018, 'doctoral', 'Advanced')
), forms (year, refusal, student_marker, analytics) AS (
    -- How each year's form words a refusal, a student and the analytics titles.
    VALUES (2017, 'I prefer not to answer', 'Student', ['Datascientist', 'Machinelearningspecialist']),
           (2018, '%prefer not to answer%', 'Yes',
            ['Data or business analyst', 'Data scientist or machine learning specialist']),
           (2019, '%prefer not to answer%', 'Yes',
            ['Data or business analyst', 'Data scientist or machine learning specialist', 'Engineer, data'])
), known_education AS (
    SELECT year, education, arg_min(level, priority) AS level
    FROM (SELECT DISTINCT year, education FROM common_responses)
    JOIN levels ON year >= since AND contains(education, fragment)
    GROUP BY ALL
), lists AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(titles|development_|databases_)')),
           string_split(coalesce(COLUMNS('^(titles|development_|databases_)'), 'Unset'), ';')
    FROM common_responses
)
SELECT lists.*,
       if(experience IS NULL, NULL, coalesce(bucket, '10+ years')) AS years_professional_experience,
       if(education LIKE refusal, NULL, coalesce(level, education)) AS education_level,
       education NOT LIKE refusal AND level IS NULL AS education_is_unmapped,
       contains(study_status, student_marker) IS TRUE AS student,
       list_has_any(titles, analytics) AS has_analytics_title,
       list_has_all(analytics, titles) AS has_analytics_title_only
FROM lists
JOIN forms USING (year)
LEFT JOIN (SELECT year, bucket, unnest(answers) AS experience FROM buckets) USING (year, experience)
LEFT JOIN known_education USING (year, education)
