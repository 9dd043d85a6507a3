-- Latest mark per source name.
SELECT tablename, MAX(start_time) AS start_time FROM load_marks GROUP BY tablename
