SELECT job_name, started_at::date AS run_date, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) - count(completed_at) AS unfinished_runs, coalesce(sum(rows_affected), 0)::bigint AS rows_affected,
       avg(seconds) AS avg_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT DISTINCT *, if(duration_seconds >= 0, duration_seconds, NULL) AS seconds FROM ${timed_run_events})
GROUP BY ALL
