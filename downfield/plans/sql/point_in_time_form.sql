-- Each training row's last five games, from what had been published before its next kickoff.
WITH asked AS (
    SELECT game.stat_id, game.player_id, game.season, game.week, next_season, next_week,
        kickoff_at AS cutoff_at
    FROM ({{training_games}}) game
    JOIN player_stats upcoming ON upcoming.stat_id = game.next_stat_id
    LEFT JOIN ({{first_listings}}) listing ON listing.game_id = upcoming.game_id
), issued AS (
    SELECT DISTINCT * FROM stat_corrections
    UNION ALL BY NAME
    SELECT *, false AS is_void FROM player_stats
), usable AS (
    WITH player_stats AS (SELECT * FROM issued WHERE position = 'WR' AND NOT is_void)
    {{offensive_lines}}
), known AS (
    SELECT asked.stat_id, line.stat_id AS line_id, ppr_points, targets,
        row_number() OVER (
            PARTITION BY asked.stat_id ORDER BY line.season DESC, line.week DESC, line.stat_id DESC
        ) AS age
    FROM asked JOIN usable line
        ON line.player_id = asked.player_id AND line.published_at < cutoff_at
        AND (line.season, line.week) < (next_season, next_week)
    WHERE NOT EXISTS (
        FROM stat_corrections later
        WHERE later.stat_id = line.stat_id AND later.published_at < cutoff_at AND (
            line.correction_id IS NULL
            OR (later.published_at, later.correction_id) > (line.published_at, line.correction_id)
        )
    )
    QUALIFY age <= 5
)
SELECT stat_id, player_id, season, week, cutoff_at, count(line_id) AS known_games,
    max(line_id) FILTER (age = 1) AS last_stat_id, max(ppr_points) FILTER (age = 1) AS last_points,
    avg(ppr_points) AS points_mean_5, avg(targets) AS targets_mean_5
FROM asked LEFT JOIN known USING (stat_id)
GROUP BY ALL
