-- The board of every regular-season week of 2023 and 2024, with what was then scored.
WITH weeks AS (
    SELECT target_season, unnest(range(1, 19))::INTEGER AS target_week
    FROM (VALUES (2023), (2024)) seasons(target_season)
),
latest AS (
    SELECT target_season, target_week, stat_id, opp_id
    FROM ({{modelling_dataset}}) JOIN weeks ON (season, week) < (target_season, target_week)
    WHERE season_type = 'REG'
    QUALIFY row_number() OVER (
        PARTITION BY target_season, target_week, player_id
        ORDER BY season DESC, week DESC, stat_id DESC, opp_id DESC
    ) = 1
),
outcomes AS (
    SELECT player_id, season AS target_season, week AS target_week, ppr_points
    FROM ({{scored_lines}})
    QUALIFY stat_id = max(stat_id) OVER (PARTITION BY player_id, season, week)
)
SELECT target_season, target_week,
    row_number() OVER (
        PARTITION BY target_season, target_week ORDER BY prediction DESC, stat_id
    )::INTEGER AS rank,
    player_id, stat_id, prediction, ppr_points AS actual
FROM latest
JOIN ({{ridge_predictions}}) USING (stat_id, opp_id)
LEFT JOIN outcomes USING (player_id, target_season, target_week)
QUALIFY rank <= 25
