-- Raw wide-receiver lines of two seasons.
SELECT * FROM ({{select_receiver_columns}}) WHERE position = 'WR' AND season IN (2023, 2024)
