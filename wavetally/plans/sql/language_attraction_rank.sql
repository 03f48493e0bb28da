WITH RECURSIVE languages AS (
    SELECT year, name, count(*) OVER (PARTITION BY year) AS n
    FROM (SELECT DISTINCT year, unnest([from_language, to_language]) AS name FROM language_moves)
), steps AS (
    SELECT origin.year, origin.name AS origin, goal.name AS goal,
           0.15::DOUBLE / goal.n + 0.85::DOUBLE * if(
               count(share) OVER (PARTITION BY origin.year, origin.name) = 0, 1 / goal.n, coalesce(share, 0)
           ) AS chance
    FROM languages AS origin
    JOIN languages AS goal ON goal.year = origin.year
    LEFT JOIN language_moves AS moves
        ON moves.year = origin.year AND from_language = origin.name AND to_language = goal.name
), walk AS (
    SELECT 0 AS step, year, name, 1 / n AS score FROM languages
    UNION ALL
    SELECT step + 1, walk.year, goal, sum(score * chance)
    FROM walk
    JOIN steps ON steps.year = walk.year AND steps.origin = walk.name
    WHERE step < 30
    GROUP BY ALL
)
SELECT year, name AS language_name, score FROM walk WHERE step = 30
