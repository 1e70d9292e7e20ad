-- Each receiver's last game and recent means.
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC, stat_id DESC)
            AS from_end
    FROM ({{offensive_lines}}) WHERE position = 'WR' AND player_id IS NOT NULL
)
SELECT player_id, count(*) AS games,
    max(season) FILTER (from_end = 1) AS last_season,
    max(week) FILTER (from_end = 1) AS last_week,
    max(ppr_points) FILTER (from_end = 1) AS last_points,
    avg(ppr_points) FILTER (from_end <= 3) AS points_mean_3,
    avg(ppr_points) FILTER (from_end <= 5) AS points_mean_5,
    avg(targets) FILTER (from_end <= 3) AS targets_mean_3,
    avg(targets) FILTER (from_end <= 5) AS targets_mean_5
FROM numbered GROUP BY player_id
