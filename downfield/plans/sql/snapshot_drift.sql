-- The lines that differ after corrections, found by comparing every cell of both pulls.
WITH pulls AS (
    SELECT 'old' AS pull, * FROM player_stats
    UNION ALL
    SELECT 'new', * FROM ({{merge_stat_corrections}})
),
sides AS (
    SELECT stat_id, bool_or(pull = 'old') AS was_there, bool_or(pull = 'new') AS is_there,
        max(points) FILTER (pull = 'old') AS old_points,
        max(points) FILTER (pull = 'new') AS new_points
    FROM (SELECT *, receptions + 1e-1 * receiving_yards + 6 * receiving_tds AS points FROM pulls)
    GROUP BY stat_id
),
cells AS (
    FROM (SELECT stat_id, COLUMNS(* EXCLUDE (pull, stat_id, published_at))::VARCHAR FROM pulls)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (stat_id))))
),
differing AS (
    SELECT stat_id, column_name FROM cells
    GROUP BY ALL HAVING count(*) = 1 OR min(cell) <> max(cell)
),
listed AS (
    SELECT stat_id, string_agg(column_name, ',' ORDER BY ordinal_position) AS names
    FROM differing JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'player_stats'
    GROUP BY stat_id
)
SELECT stat_id,
    CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'changed' END
        AS change,
    CASE WHEN was_there AND is_there THEN names END AS changed_columns,
    old_points, new_points
FROM sides JOIN listed USING (stat_id)
