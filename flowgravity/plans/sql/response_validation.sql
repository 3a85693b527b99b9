-- uses: distinct_responses
SELECT response_id, leaf, block ->> ('$.' || leaf) AS leaf_value
FROM (SELECT response_id, document -> 'validation' AS block,
             unnest(['status.name', 'status.code', 'message', 'count.value', 'count.timer.millis', 'cached']) AS leaf
      FROM distinct_responses)
WHERE leaf_value IS NOT NULL
