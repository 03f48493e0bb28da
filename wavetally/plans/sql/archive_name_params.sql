SELECT download_id, file_name, replace(stem, '_' || digits, '') AS survey_id, digits::INTEGER AS year,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, download_id DESC) = 1 AS is_current
FROM (
    SELECT *, replace(replace(file_name, 'survey_', ''), '.zip', '') AS stem,
           if(regexp_full_match(right(stem, 4), '[0-9]{4}'), right(stem, 4), NULL) AS digits
    FROM survey_archives
)
