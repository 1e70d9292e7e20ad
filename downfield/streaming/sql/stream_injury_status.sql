-- The latest report of each player and game week.
SELECT gsis_id, season, week, count(DISTINCT report_id) OVER game_week AS report_count,
    report_id, nullif(lower(trim(report_status, ' ')), '') AS injury_status, date_modified
FROM injuries WHERE gsis_id IS NOT NULL
WINDOW game_week AS (PARTITION BY gsis_id, season, week)
QUALIFY row_number() OVER (game_week ORDER BY date_modified DESC NULLS LAST, report_id DESC) = 1
