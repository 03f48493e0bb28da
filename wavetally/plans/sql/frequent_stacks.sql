WITH RECURSIVE items AS (
    SELECT row_id, year, prefix || choice AS item, size
    FROM ticked_choices
    JOIN (VALUES ('development_languages_used', 'language:'), ('databases_used', 'database:'),
                 ('development_environments', 'editor:')) AS prefixes (list_name, prefix) USING (list_name)
    JOIN (SELECT year, count(*) AS size FROM common_responses GROUP BY year) USING (year)
), holders AS (
    SELECT DISTINCT row_id, year, NULL::VARCHAR AS stack, '' AS last_item, 0 AS item_count FROM items
    UNION ALL
    SELECT row_id, year, concat_ws(';', stack, item), item, item_count + 1
    FROM holders
    JOIN items USING (row_id, year)
    WHERE item > last_item
    QUALIFY 50 * count(*) OVER (PARTITION BY year, stack, item) >= greatest(size, 500)
)
SELECT year, stack, item_count, count(*) AS responses FROM holders WHERE item_count > 0 GROUP BY ALL
