SELECT download_id, file_name, row_number() OVER history AS version,
       lag(download_id) OVER history AS previous_download_id,
       CASE file_bytes = lag(file_bytes) OVER history WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'new' END
           AS change,
       octet_length(file_bytes) AS size_bytes
FROM survey_archives
WINDOW history AS (PARTITION BY file_name ORDER BY landed_at, download_id)
