-- The first listing of each game.
SELECT * FROM schedules
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY schedule_id) = 1
