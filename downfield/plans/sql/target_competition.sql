-- Each team's pecking order for targets in a season.
WITH totals AS (
    SELECT team, season, player_id, sum(targets)::BIGINT AS targets
    FROM player_stats WHERE team IS NOT NULL AND player_id IS NOT NULL AND targets > 0 GROUP BY ALL
),
shares AS (
    SELECT *, targets / sum(targets) OVER (PARTITION BY team, season) AS season_share FROM totals
)
SELECT *, rank() OVER (PARTITION BY team, season ORDER BY targets DESC)::INTEGER AS depth_rank,
    sum(season_share ^ 2) OVER (PARTITION BY team, season) AS team_concentration
FROM shares
