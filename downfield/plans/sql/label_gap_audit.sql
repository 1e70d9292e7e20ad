-- How far ahead labels lie, by the splits of the row and of its label.
WITH games AS (
    SELECT * FROM ({{offensive_lines}}) WHERE position = 'WR' AND season BETWEEN 2015 AND 2024
),
splits AS ({{season_splits}})
SELECT own.split, ahead.split AS label_split,
    CASE
        WHEN next_season = game.season AND next_week = week THEN 'same_week'
        WHEN next_season = game.season AND next_week = week + 1 THEN 'next_week'
        WHEN next_season = game.season THEN 'later_week'
        WHEN next_season = game.season + 1 THEN 'next_season'
        ELSE 'later_season'
    END AS gap,
    count(*) AS row_count, avg(next_week_ppr_points) AS mean_label
FROM ({{labelled_games}}) game
JOIN splits own ON own.season = game.season
JOIN splits ahead ON ahead.season = game.next_season
GROUP BY ALL
