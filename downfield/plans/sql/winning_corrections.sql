-- The correction that counts for each line.
SELECT * FROM stat_corrections
QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY published_at DESC, correction_id DESC) = 1
