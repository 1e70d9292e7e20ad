-- What the next opponent allowed in its five weeks before the predicted game.
WITH defense_weeks AS (
    SELECT opponent_team, season, week, sum(ppr_points) AS points, sum(rec_yds) AS yards
    FROM ({{scored_receiver_lines}}) GROUP BY ALL
),
recent AS (
    SELECT game.stat_id, game.player_id, game.season, game.week,
        upcoming.opponent_team AS next_opponent, earlier.points, earlier.yards
    FROM ({{training_games}}) game
    JOIN player_stats upcoming ON upcoming.stat_id = game.next_stat_id
    LEFT JOIN defense_weeks earlier
        ON earlier.opponent_team = upcoming.opponent_team
        AND (earlier.season, earlier.week) < (upcoming.season, upcoming.week)
    QUALIFY row_number() OVER (
        PARTITION BY game.stat_id ORDER BY earlier.season DESC, earlier.week DESC
    ) <= 5
)
SELECT stat_id, player_id, season, week, next_opponent, count(points) AS defense_games,
    avg(points) AS points_allowed, avg(yards) AS yards_allowed
FROM recent GROUP BY ALL
