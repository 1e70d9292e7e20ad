-- Whether each line was played at home.
SELECT stat_id, team, home_team, is_home FROM ({{join_schedule_context}})
