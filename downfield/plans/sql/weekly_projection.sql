-- The 25 highest projections for week 6 of 2024.
SELECT row_number() OVER (ORDER BY prediction DESC, stat_id)::INTEGER AS rank,
    latest.player_id, player_display_name, player_name, latest.team, latest.season, latest.week,
    prediction AS pred_next_week_ppr_ridge
FROM ({{latest_row_as_of}}) latest JOIN ({{ridge_predictions}}) USING (stat_id, opp_id)
QUALIFY rank <= 25
