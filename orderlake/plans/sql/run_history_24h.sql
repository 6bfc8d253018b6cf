SELECT run_id, name, state, scheduled_time, completed_time, error_message, rows_loaded
FROM task_runs
WHERE scheduled_time >= (SELECT max(scheduled_time) FROM task_runs) + INTERVAL 1 HOUR - INTERVAL 24 HOUR
