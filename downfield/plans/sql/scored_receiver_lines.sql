-- Wide-receiver lines whose points are known.
SELECT * FROM ({{scored_lines}}) WHERE position = 'WR' AND ppr_points IS NOT NULL
