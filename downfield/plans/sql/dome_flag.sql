-- Whether each line was played in a dome.
SELECT stat_id, roof, is_dome FROM ({{join_schedule_context}})
