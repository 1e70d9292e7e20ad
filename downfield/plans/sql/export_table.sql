-- An export reads back exactly as it was written.
{{scan_weekly_stats}}
