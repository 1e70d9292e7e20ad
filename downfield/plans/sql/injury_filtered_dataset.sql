-- Training rows with the last report before the predicted game, unless it ruled the player out.
WITH reported AS (
    SELECT game.stat_id, game.player_id, game.season, game.week, report_id,
        nullif(lower(trim(report_status, ' ')), '') AS injury_status, next_week_ppr_points
    FROM ({{training_games}}) game
    JOIN player_stats upcoming ON upcoming.stat_id = game.next_stat_id
    LEFT JOIN ({{first_listings}}) listing ON listing.game_id = upcoming.game_id
    LEFT JOIN injuries report
        ON report.gsis_id = game.player_id
        AND report.season = upcoming.season AND report.week = upcoming.week
        AND report.date_modified < listing.kickoff_at
    QUALIFY row_number() OVER (
        PARTITION BY game.stat_id ORDER BY date_modified DESC, report_id DESC
    ) = 1
)
SELECT * FROM reported WHERE coalesce(injury_status, '') NOT IN ('out', 'doubtful')
