-- Scored lines without return-only games.
SELECT * FROM ({{scored_lines}}) WHERE NOT (return_total > 0 AND offense_total <= 0)
