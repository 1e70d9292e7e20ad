-- The correlation of each pair among features and label, over the train rows.
WITH cells AS (
    SELECT stat_id, opp_id, name, cell
    FROM (SELECT * FROM ({{model_frame}}) WHERE split = 'train')
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (
        stat_id, opp_id, player_id, player_name, player_display_name,
        season, week, team, opponent_team, split
    ))))
)
SELECT a.name AS column_a, b.name AS column_b,
    CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell) THEN corr(a.cell, b.cell) END
        AS correlation
FROM cells a JOIN cells b USING (stat_id, opp_id)
WHERE a.name < b.name
GROUP BY ALL
