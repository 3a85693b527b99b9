-- uses: distinct_responses, response_landing, response_validation
WITH answers AS (
    SELECT l.*, fetched_at,
           CASE WHEN regexp_full_match(leaf_value, '[+-]?[0-9]+') THEN TRY_CAST(leaf_value AS BIGINT) END AS n_announced,
           coalesce(n_announced > n_records, false) OR n_records >= 50000 AS cut
    FROM response_landing l
    JOIN distinct_responses USING (response_id)
    LEFT JOIN (FROM response_validation WHERE leaf = 'count.value') USING (response_id)
    WHERE status <> 'failed'
)
SELECT response_id, area_id, request_code, request_years, n_announced, n_records,
       EXISTS (FROM answers b WHERE NOT b.cut AND b.fetched_at > a.fetched_at AND b.area_id = a.area_id
               AND b.request_code = a.request_code AND b.request_years = a.request_years) AS made_good
FROM answers a
WHERE cut
