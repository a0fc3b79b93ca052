-- Runs that ended too late or overlapped another run of their job.
WITH runs AS (
    SELECT job_id, run_ts, min(started_at) AS started_at, max(ended_at) AS ended_at
    FROM step_outcomes GROUP BY ALL
), judged AS (
    SELECT *, ended_at >= run_ts + INTERVAL 24 HOUR AS past_deadline,
        (SELECT count(*) FROM runs o WHERE o.job_id = r.job_id AND o.run_ts <> r.run_ts
            AND o.started_at < r.ended_at AND o.ended_at > r.started_at) AS overlap_count
    FROM runs r
)
SELECT * FROM judged WHERE past_deadline OR overlap_count > 0
