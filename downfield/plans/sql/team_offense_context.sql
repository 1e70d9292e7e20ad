-- The totals of a receiver's team in its five weeks before the game.
WITH team_weeks AS (
    SELECT team, season, week,
        coalesce(sum(targets), 0) AS targets, coalesce(sum(carries), 0) AS carries,
        coalesce(sum(receiving_yards), 0) AS yards, coalesce(sum(receiving_tds), 0) AS tds
    FROM player_stats GROUP BY ALL
),
recent AS (
    SELECT game.stat_id, game.player_id, game.season, game.week, game.team,
        earlier.targets, earlier.carries, earlier.yards, earlier.tds
    FROM ({{training_games}}) game
    LEFT JOIN team_weeks earlier
        ON earlier.team = game.team AND (earlier.season, earlier.week) < (game.season, game.week)
    QUALIFY row_number() OVER (
        PARTITION BY game.stat_id ORDER BY earlier.season DESC, earlier.week DESC
    ) <= 5
)
SELECT stat_id, player_id, season, week, team, count(targets) AS team_games,
    avg(targets) AS team_targets, avg(yards) AS team_rec_yds, avg(tds) AS team_rec_tds,
    sum(targets) / nullif(sum(targets + carries), 0) AS team_pass_rate
FROM recent GROUP BY ALL
