WITH ticks AS (
    SELECT row_id, year, choice, regexp_extract(list_name, 'language|database') AS family, list_name LIKE '%used' AS used
    FROM ticked_choices
    WHERE family <> ''
    QUALIFY count(DISTINCT list_name) OVER (PARTITION BY row_id, family) = 2
), stances AS (
    SELECT row_id, year, family, choice, bool_or(used) AS uses, bool_or(NOT used) AS wants FROM ticks GROUP BY ALL
)
SELECT year, family, choice, count(*) FILTER (uses) AS users, count(*) FILTER (uses AND wants) AS kept,
       users - kept AS dropped, count(*) - users AS newcomers, kept / nullif(users, 0) AS kept_share
FROM stances
GROUP BY year, family, choice
