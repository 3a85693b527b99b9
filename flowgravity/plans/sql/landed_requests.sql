-- uses: response_landing
-- The bilateral requests that have an answer, archived or newly landed.
SELECT area_id, request_code, request_years FROM trade_records WHERE NOT regexp_matches(file_name, 'all|total')
UNION
SELECT area_id, request_code, request_years FROM response_landing WHERE status <> 'failed'
