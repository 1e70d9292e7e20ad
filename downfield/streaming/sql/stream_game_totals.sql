-- Each team's receiving totals per game.
SELECT game_id, team, (team = home_team)::TINYINT AS is_home, total_line, count(*) AS line_count,
    sum(coalesce(targets, 0))::BIGINT AS targets,
    sum(coalesce(receptions, 0))::BIGINT AS receptions,
    sum(coalesce(receiving_yards, 0))::BIGINT AS receiving_yards,
    sum(coalesce(receiving_tds, 0))::BIGINT AS receiving_tds
FROM player_stats LEFT JOIN ({{dedupe_schedule}}) USING (game_id)
WHERE game_id IS NOT NULL AND team IS NOT NULL
GROUP BY ALL
