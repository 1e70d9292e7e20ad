-- Scored against expected points, per receiver and season.
WITH newest AS (
    SELECT * FROM ff_opportunity
    QUALIFY opp_id = max(opp_id) OVER (PARTITION BY player_id, season, week)
)
SELECT player_id, season, count(*) AS games, sum(ppr_points) AS actual_points,
    sum(rec_fantasy_points_exp) AS expected_points,
    (actual_points - expected_points) / games AS surplus_per_game
FROM ({{scored_receiver_lines}}) JOIN newest USING (player_id, season, week)
WHERE isfinite(rec_fantasy_points_exp)
GROUP BY player_id, season HAVING games >= 4
