-- uses: distinct_responses, response_landing
WITH attempts AS (
    SELECT l.area_id, l.request_code, l.request_years, status = 'failed' AS failed, row_number() OVER request AS attempt,
           count(*) FILTER (status <> 'failed') OVER request AS run
    FROM response_landing l JOIN distinct_responses USING (response_id)
    WINDOW request AS (PARTITION BY l.area_id, l.request_code, l.request_years ORDER BY fetched_at, response_id)
)
SELECT area_id, request_code, request_years, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       max(streak) AS longest_run, count(*) FILTER (failed AND streak % 3 = 0) AS n_alarms,
       arg_max(failed, attempt) AS still_failing
FROM (SELECT *, count(*) FILTER (failed) OVER (
          PARTITION BY area_id, request_code, request_years, run ORDER BY attempt) AS streak
      FROM attempts)
GROUP BY ALL
HAVING bool_or(failed)
