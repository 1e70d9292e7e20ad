-- The rows of an enclosing `latest` that have every input of `model`, with its prediction.
SELECT player_id, player_display_name, team, stat_id, season, week,
    any_value(intercept) + sum(coefficient * (cell - centre) / scale) AS prediction
FROM latest
UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (
    stat_id, player_id, player_name, player_display_name,
    season, week, season_type, team, opponent_team
))))
JOIN model USING (feature)
WHERE isfinite(cell)
GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM model)
