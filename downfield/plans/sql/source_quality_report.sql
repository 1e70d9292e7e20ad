-- How many rows of each raw table break each rule.
WITH box_scores AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (player_id IS NULL) AS null_player,
        count(*) FILTER (receptions + receiving_yards + receiving_tds IS NULL) AS unscorable,
        count(*) FILTER (receptions > targets) AS excess_catches,
        count(*) FILTER (isnan(target_share) OR isnan(air_yards_share) OR isnan(wopr)) AS nan_share,
        count(*) FILTER (game_id IS NULL OR game_id NOT IN (SELECT game_id FROM schedules))
            AS unknown_game,
        count(player_id) FILTER (player_id NOT IN (SELECT gsis_id FROM players)) AS unknown_player,
        count(player_id) - count(DISTINCT (player_id, season, week)) FILTER (player_id IS NOT NULL)
            AS repeated_key
    FROM player_stats
)
SELECT 'player_stats' AS source, rule, checked_rows, failed_rows
FROM box_scores UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE (checked_rows))))
UNION ALL
SELECT 'ff_opportunity', 'repeated_key', count(*),
    count(player_id) - count(DISTINCT (player_id, season, week)) FILTER (player_id IS NOT NULL)
FROM ff_opportunity
UNION ALL
SELECT 'schedules', 'repeated_key', count(*), count(*) - count(DISTINCT game_id) FROM schedules
UNION ALL
SELECT 'players', 'repeated_key', count(*), count(*) - count(DISTINCT gsis_id) FROM players
