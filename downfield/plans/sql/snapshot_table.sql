-- A snapshot holds exactly what its source held.
{{scan_weekly_stats}}
