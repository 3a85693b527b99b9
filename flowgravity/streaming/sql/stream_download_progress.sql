-- uses: distinct_responses, response_landing
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'failed') AS n_failed, CAST(sum(n_records) AS BIGINT) AS n_records
FROM response_landing JOIN distinct_responses USING (response_id)
GROUP BY ALL
