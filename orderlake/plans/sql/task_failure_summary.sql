SELECT name, count(*) AS runs,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
       max(scheduled_time) FILTER (WHERE state = 'FAILED') AS last_failure_time,
       (SELECT min(f.error_message) FROM task_runs f
        WHERE f.name = r.name AND f.state = 'FAILED'
          AND f.scheduled_time = max(r.scheduled_time) FILTER (WHERE r.state = 'FAILED')) AS last_error,
       avg(epoch_us(completed_time) - epoch_us(scheduled_time)) / 1e6 AS mean_seconds
FROM task_runs r
GROUP BY name
