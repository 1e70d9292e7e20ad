-- How long after kickoff the lines of each UTC day were published.
WITH delays AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS publish_date,
        (epoch_us(published_at) - epoch_us(kickoff_at)) / 1e6 AS delay_seconds
    FROM player_stats LEFT JOIN ({{first_listings}}) USING (game_id)
)
SELECT publish_date, count(*) AS line_count, count(*) - count(delay_seconds) AS unknown_count,
    count(*) FILTER (delay_seconds > 48 * 3600) AS late_count,
    floor(max(delay_seconds))::BIGINT AS max_delay_seconds
FROM delays GROUP BY ALL
